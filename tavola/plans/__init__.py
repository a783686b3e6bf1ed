"""The analyses and table jobs, one subpackage per business area.

* ``restaurant`` - purchases, favourites, loyalty enrolment and points
* ``delivery``   - order volumes, courier performance, recipes, ingredients, revenue and profit
* ``tables``     - loading, cleaning and maintaining stored tables
* ``estimates``  - approximate counts and quantiles for dashboards

Each analysis has two forms: a function of DataFrames (the logic) and a ``*_job(spark, source)``
function that reads the raw tables of a data folder and applies it. Where a result can be stated
in plain SQL, a ``.sql`` file of the same name beside the module states it independently; the
tests run that SQL in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def statement(package: str, name: str) -> str:
    """The SQL statement ``name``.sql stored beside the code of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
