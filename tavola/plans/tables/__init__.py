"""Table jobs: loading, cleaning and maintaining stored tables (see ``jobs``)."""
