"""Upserts into relational tables: as a DataFrame merge, and over JDBC.

The merge semantics (update when the key exists, insert otherwise, leave other
rows alone, never two rows per key) are computed as a full outer join, which
works on any table Spark can read and write. For a JDBC target the same
result is reached by writing the changed rows to a staging table in bulk and
running one ``MERGE`` (or, for MySQL, ``ON DUPLICATE KEY UPDATE``) statement.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.session import written_once


def merge_upsert(existing: DataFrame, changes: DataFrame, key: str,
                 written_at: F.Column | None = None, stamp_col: str = "updated_at") -> DataFrame:
    """The table after upserting ``changes`` (one row per key) into ``existing``.

    Rows of ``existing`` without a change keep all their values; changed and
    new rows get ``written_at`` (default: the current time) in ``stamp_col``.
    Applying the same changes again gives the same values.
    """
    stamp = written_at if written_at is not None else F.current_timestamp()
    value_cols = [c for c in existing.columns if c not in (key, stamp_col)]
    e = existing.alias("e")
    c = changes.select(key, *value_cols).withColumn("_changed", F.lit(True)).alias("c")
    j = e.join(c, F.col(f"e.{key}") == F.col(f"c.{key}"), "full_outer")
    changed = F.col("c._changed").isNotNull()
    out = [F.coalesce(F.col(f"c.{key}"), F.col(f"e.{key}")).alias(key)]
    out += [F.when(changed, F.col(f"c.{v}")).otherwise(F.col(f"e.{v}")).alias(v) for v in value_cols]
    out.append(F.when(changed, stamp).otherwise(F.col(f"e.{stamp_col}")).alias(stamp_col))
    return j.select(*out)


def is_mysql(url: str) -> bool:
    return url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))


def quoted(name: str, mysql: bool = False) -> str:
    """A column or table name as an SQL identifier, dots separating its parts."""
    mark = "`" if mysql else '"'
    return ".".join(mark + part.replace(mark, 2 * mark) + mark for part in name.split("."))


def table_ddl(table: str, columns: dict[str, str], key: list[str], mysql: bool = False) -> str:
    """``CREATE TABLE`` text with an explicit primary key and quoted names, as the upserts use them."""
    body = ", ".join(f"{quoted(c, mysql)} {t}" for c, t in columns.items())
    return f"CREATE TABLE IF NOT EXISTS {quoted(table, mysql)} ({body}, PRIMARY KEY ({', '.join(quoted(k, mysql) for k in key)}))"


def key_width(df: DataFrame, key: str, minimum: int = 30) -> int:
    """A ``VARCHAR`` width that holds every key in ``df`` (at least ``minimum``),
    so no id is truncated by the table's declared width."""
    longest = df.agg(F.max(F.length(key))).first()[0] or 0
    return max(minimum, int(longest))


def exact_text(width: int, mysql: bool = False) -> str:
    """The type of a text key of up to ``width`` characters that compares exactly.
    MySQL's usual text types take ``A`` for ``a`` and leave trailing spaces out of
    account; its binary type compares the UTF-8 bytes."""
    return f"VARBINARY({4 * width})" if mysql else f"VARCHAR({width})"


def changes_query(table: str, staging: str, key: list[str], value: str, mysql: bool = False) -> str:
    """What upserting the staged rows will insert or change, with the old and new
    value of one column. Keys are compared as the upsert compares them."""
    def q(name: str) -> str:
        return quoted(name, mysql)

    same = f"t.{q(value)} <=> s.{q(value)}" if mysql else f"t.{q(value)} IS NOT DISTINCT FROM s.{q(value)}"
    # a text key from a staging table takes part as bytes where the target's key is binary
    on = " AND ".join(f"t.{q(c)} = " + (f"CAST(s.{q(c)} AS BINARY)" if mysql else f"s.{q(c)}") for c in key)
    return (f"SELECT {', '.join(f's.{q(c)}' for c in key)}, CASE WHEN t.{q(key[0])} IS NULL THEN 'insert' ELSE 'update' END AS {q('change')}, "
            f"t.{q(value)} AS {q('old')}, s.{q(value)} AS {q('new')} FROM {q(staging)} s LEFT JOIN {q(table)} t ON {on} "
            f"WHERE t.{q(key[0])} IS NULL OR NOT ({same})")


def merge_statement(table: str, staging: str, key: list[str], values: list[str]) -> str:
    """Standard SQL ``MERGE`` from a staging table into the target, by key.
    All names are quoted, as they are when Spark makes the staging table."""
    k, v = [quoted(c) for c in key], [quoted(c) for c in values]
    on = " AND ".join(f"t.{c} = s.{c}" for c in k)
    update = f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in v)} " if v else ""
    return (f"MERGE INTO {quoted(table)} t USING {quoted(staging)} s ON {on} {update}"
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(k + v)}) VALUES ({', '.join('s.' + c for c in k + v)})")


def mysql_upsert_statement(table: str, staging: str, key: list[str], values: list[str]) -> str:
    """The same for MySQL and MariaDB, which have no ``MERGE``. The key columns
    must be the table's primary key or a unique index."""
    columns = [quoted(c, mysql=True) for c in key + values]
    update = ", ".join(f"{c} = VALUES({c})" for c in columns[len(key):] or columns[:1])
    return (f"INSERT INTO {quoted(table, mysql=True)} ({', '.join(columns)}) "
            f"SELECT {', '.join(columns)} FROM {quoted(staging, mysql=True)} ON DUPLICATE KEY UPDATE {update}")


def jdbc_upsert(spark: SparkSession, rows: DataFrame, url: str, table: str, key: list[str],
                properties: dict, staging: str | None = None, report: str | None = None) -> DataFrame | None:
    """Upsert ``rows`` (one per key) into a JDBC table.

    The rows go to a staging table of this run in bulk from the executors; one
    statement then applies them atomically, and the staging table that this run
    made is dropped. Replaying the same rows changes nothing. A staging table
    named by the caller must not exist yet.

    With ``report``, a column's name, returns what changed in that column, as
    :func:`changes_query` tells it from the same staged rows just before they are applied.
    """
    mysql = is_mysql(url)
    staging = staging or f"{table}_{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").jdbc(url, quoted(staging, mysql), properties=properties)
    values = [c for c in rows.columns if c not in key]
    statement = (mysql_upsert_statement if mysql else merge_statement)(table, staging, key, values)
    changes = None
    if report:
        found = spark.read.format("jdbc").options(**properties, url=url, query=changes_query(table, staging, key, report, mysql))
        changes = written_once(found.load(), "changes")
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        st = conn.createStatement()
        st.executeUpdate(statement)
        st.executeUpdate(f"DROP TABLE {quoted(staging, mysql)}")
        st.close()
    finally:
        conn.close()
    return changes
