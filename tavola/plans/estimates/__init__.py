"""Approximate counts and quantiles for dashboards (see ``sketches``)."""
