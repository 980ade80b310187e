"""Fixed schemas of the snapshot tables and readers for them.

Snapshots are Parquet tables named ``<name>.parquet`` under one folder.  They
are always read with the schema below, so a drifting export fails loudly
instead of silently changing types, and Spark skips schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampType()
_BIN = T.BinaryType()
_AMOUNT = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Ledger: crosswalk, document headers, distribution lines, asset lines.
    "account_xwalk": _schema(("old_key", _I), ("old_code", _S), ("new_code", _S), ("new_key", _I)),
    "project_docs": _schema(
        ("doc_id", _L), ("doc_number", _S), ("project_code", _S), ("doc_type", _S), ("doc_date", _TS),
        ("debit_account", _I), ("credit_account", _I), ("overhead_account", _I), ("loaded_at", _TS),
    ),
    "project_dists": _schema(
        ("doc_id", _L), ("line_seq", _I), ("account", _I), ("amount", _AMOUNT), ("dist_type", _S),
        ("doc_date", _TS), ("loaded_at", _TS), ("memo", _S),
    ),
    "asset_dists": _schema(
        ("asset_id", _L), ("asset_class", _S), ("account", _I), ("amount", _AMOUNT),
        ("dist_date", _TS), ("loaded_at", _TS),
    ),
    # Addresses: ERP roads, GIS civic points, ERP parcels.
    "road_names": _schema(("row_id", _L), ("road", _S), ("municipality", _S)),
    "civic_addresses": _schema(
        ("object_id", _L), ("road", _S), ("address", _S), ("road_id", _L), ("postal_code", _S), ("edited_at", _TS),
    ),
    "parcel_addresses": _schema(
        ("row_id", _L), ("addr1", _S), ("addr2", _S), ("addr3", _S), ("addr_index", _L), ("roll_number", _S),
    ),
    # Directory export, one row per entry (a big group repeats per member page).
    "dir_entries": _schema(
        ("distinguishedName", _S), ("cn", _S), ("sAMAccountName", _S), ("givenName", _S), ("sn", _S),
        ("displayName", _S), ("title", _S), ("department", _S), ("mail", _S), ("telephoneNumber", _S),
        ("userPrincipalName", _S), ("employeeID", _S), ("createTimeStamp", _TS), ("whenCreated", _TS),
        ("whenChanged", _TS), ("physicalDeliveryOfficeName", _S), ("lastLogon", _S), ("homeDrive", _S),
        ("homeDirectory", _S), ("scriptPath", _S), ("manager", _S), ("objectClass", T.ArrayType(_S)),
        ("objectCategory", _S), ("member", T.ArrayType(_S)), ("userAccountControl", _I),
    ),
    # HR positions with the login of the holder.
    "position_logins": _schema(
        ("LoginName", _S), ("EmpNo", _S), ("PositionCode", _S), ("PositionDesc", _S), ("JobCode", _S),
        ("Locn", _S), ("LocnDesc", _S), ("ReportsToPosition", _S), ("ReportsToPositionDesc", _S),
    ),
    # Security catalogs of many servers.
    "server_logins": _schema(
        ("server", _S), ("name", _S), ("sid", _BIN), ("type", _S), ("is_disabled", _I),
        ("default_database_name", _S), ("create_date", _TS), ("modify_date", _TS), ("hasaccess", _I),
        ("denylogin", _I), ("is_policy_checked", _I), ("is_expiration_checked", _I),
    ),
    # Stored password hashes of the SQL logins in both catalogs.
    "login_passwords": _schema(("server", _S), ("name", _S), ("password_hash", _BIN)),
    "legacy_logins": _schema(
        ("server", _S), ("name", _S), ("sid", _BIN), ("xstatus", _I), ("srvid", _I), ("has_password", T.BooleanType()),
    ),
    "db_users": _schema(
        ("server", _S), ("database", _S), ("user_name", _S), ("sid", _BIN), ("type", _S), ("create_date", _TS),
    ),
}

# The same directory, exported earlier.
SCHEMAS["dir_entries_prior"] = SCHEMAS["dir_entries"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read snapshot ``name`` under ``root`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read snapshot ``name`` as a stream of appended files.

    ``source`` is a landing folder that receives new Parquet files, or a path
    pattern.  Each file is processed exactly once; progress lives in the
    query's checkpoint.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def snapshot_pattern(root: str, name: str) -> str:
    """A path pattern that matches exactly the snapshot ``name`` under ``root``.

    File stream sources need a folder or a pattern; a pattern works both when
    the snapshot is one file and when it is a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the snapshots under ``root`` as temporary views named like the tables,
    so analysts can query them with ``spark.sql``.  Returns the view names."""
    chosen = names or sorted(SCHEMAS)
    for name in chosen:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return chosen
