"""Entry points that run each job against a folder of exported tables.

Each takes `(spark, data_dir)` and returns a DataFrame. The exports are never modified: jobs that
write output use a new workspace in the cluster's shared folder.

The `sql` folder holds equivalent DuckDB queries, where expressible in SQL, as an independent check.
"""

import re
from importlib.resources import files


def duckdb_sql(name: str) -> str:
    """Load `sql/<name>.sql`, replacing each `-- include <part>` line with the named shared fragment."""
    sql = files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"^-- include (\w+)$",
        lambda match: duckdb_sql(f"parts/{match[1]}"),
        sql,
        flags=re.MULTILINE,
    )
