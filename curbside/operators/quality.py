"""Validation, quarantine, load profiling and key audits.

Validations tag each row with the sorted list of rules it breaks; nothing is
dropped silently. Audits aggregate the child side by key before joining, so a hot
key (such as ``UNKNOWN_LOCATION``) is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside import schemas
from curbside.functions import keys, parse


def reasons(checks: dict[str, Column]) -> Column:
    """The names of the failed checks, sorted, as an array (empty when all pass)."""
    ordered = sorted(checks)
    return F.array_compact(F.array(*[F.when(F.coalesce(checks[n], F.lit(False)), F.lit(n)) for n in ordered]))


def citation_checks() -> dict[str, Column]:
    """Rules a landed citation (bronze text) must pass to be usable."""
    return {
        "missing_ticket": F.col("ticket_number").isNull() | (F.trim("ticket_number") == ""),
        "bad_issue_date": parse.to_ntz("issue_date").isNull(),
        "bad_fine": parse.to_money("fine_amount").isNull(),
        "bad_issue_time": keys.clock_key(parse.pad_hhmm("issue_time")).isNull(),
    }


def tag_citations(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("reasons", reasons(citation_checks()))


def occupancy_checks(known_space: Column) -> dict[str, Column]:
    """Rules a landed sensor event must pass; ``known_space`` tells whether its space is listed."""
    return {
        "missing_space": F.col("spaceid").isNull(),
        "bad_time": parse.to_ntz("eventtime").isNull(),
        "bad_state": ~F.coalesce(F.col("occupancystate").isin(*schemas.OCCUPANCY_STATES), F.lit(False)),
        "unknown_space": F.col("spaceid").isNotNull() & ~known_space,
    }


def tag_occupancy(bronze: DataFrame, inventory: DataFrame) -> DataFrame:
    """Tag events with their failed rules; spaces are checked against every inventory run."""
    listed = (
        inventory.filter(F.col("spaceid").isNotNull())
        .select(F.col("spaceid").alias("_listed"))
        .distinct()
    )
    joined = bronze.join(listed, bronze["spaceid"] == listed["_listed"], "left")
    tagged = joined.withColumn("reasons", reasons(occupancy_checks(F.col("_listed").isNotNull())))
    return tagged.drop("_listed")


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed rows without ``reasons``, failed rows with them)."""
    failed = F.size("reasons") > 0
    return tagged.filter(~failed).drop("reasons"), tagged.filter(failed)


def profile(feed: str, df: DataFrame, columns: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Per column: rows, values present in the landed text, and values lost in typing.

    ``columns`` maps an output column name to (landed text, typed value). One
    aggregate pass over ``df`` computes every count.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, (raw, typed) in columns.items():
        aggs += [
            F.count(raw).alias(f"{name}__present"),
            F.count_if(raw.isNotNull() & typed.isNull()).alias(f"{name}__lost"),
        ]
    one = df.agg(*aggs)
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__present").alias("present"),
                 F.col(f"{n}__lost").alias("lost"))
        for n in columns
    ]
    return one.select(F.lit(feed).alias("feed"), "rows", F.explode(F.array(*entries)).alias("_e")).select(
        "feed", "_e.column_name", "rows", "_e.present", "_e.lost"
    )


def profile_load(citations: DataFrame, occupancy: DataFrame, inventory: DataFrame) -> DataFrame:
    """Values present and lost to failed casts for every typed column of the three feeds."""
    cit = profile(schemas.CITATIONS, citations, {
        "issue_date": (F.col("issue_date"), parse.to_ntz("issue_date")),
        "agency": (F.col("agency"), parse.to_int("agency")),
        "fine_amount": (F.col("fine_amount"), parse.to_money("fine_amount")),
        "loc_lat": (F.col("loc_lat"), parse.to_double("loc_lat")),
        "loc_long": (F.col("loc_long"), parse.to_double("loc_long")),
    })
    occ = profile(schemas.OCCUPANCY, occupancy, {
        "eventtime": (F.col("eventtime"), parse.to_ntz("eventtime")),
    })
    inv = profile(schemas.INVENTORY, inventory, {
        "latitude": (F.col("latlng"), parse.json_number("latlng", "latitude")),
        "longitude": (F.col("latlng"), parse.json_number("latlng", "longitude")),
    })
    return cit.unionByName(occ).unionByName(inv)


def audit_relationship(name: str, child: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """Row counts, NULL keys, orphan rows and duplicate dimension keys of one relationship."""
    per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    dim_keys = dim.groupBy(F.col(dim_column).alias("_k")).agg(F.count(F.lit(1)).alias("_d"))
    joined = per_key.join(dim_keys, "_k", "left")
    child_stats = joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_d").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
    )
    dups = dim_keys.filter(F.col("_k").isNotNull() & (F.col("_d") > 1)).agg(F.count(F.lit(1))).scalar()
    return child_stats.select(
        F.lit(name).alias("relationship"), "child_rows", "null_keys", "orphan_rows",
        dups.alias("duplicate_dim_keys"),
    )


# (child table, key column, dimension, dimension key column) of every star relationship.
RELATIONSHIPS = [
    ("fact_citation", "date_key", "dim_date", "date_key"),
    ("fact_citation", "agency_key", "dim_agency", "agency_key"),
    ("fact_citation", "meter_key", "dim_meter", "meter_key"),
    ("fact_citation", "time_of_day_key", "dim_time_of_day", "time_of_day_key"),
    ("fact_citation", "violation_key", "dim_violation", "violation_key"),
    ("fact_citation", "location_key", "dim_location", "location_key"),
    ("fact_citation", "vehicle_key", "dim_vehicle", "vehicle_key"),
    ("fact_occupancy", "meter_key", "dim_meter", "meter_key"),
    ("fact_occupancy", "date_key", "dim_date", "date_key"),
    ("fact_occupancy", "time_of_day_key", "dim_time_of_day", "time_of_day_key"),
    ("dim_meter", "location_key", "dim_location", "location_key"),
]


def audit_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """One audit row per star relationship, named ``child.column->dimension``."""
    parts = [
        audit_relationship(f"{c}.{col}->{d}", gold[c], col, gold[d], dcol) for c, col, d, dcol in RELATIONSHIPS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_versions(bronze: DataFrame, columns: Sequence[str] = tuple(schemas.CITATION_COLUMNS)) -> DataFrame:
    """Tickets landed with differing values: distinct versions, runs, and the differing columns.

    Versions are distinct tuples of the feed columns (run id excluded, NULL equal
    to NULL). A column differs when its least and greatest value over the
    ticket's versions differ (NULL counts as a value), which needs no distinct
    count per column.
    """
    cols = [c for c in columns if c != "ticket_number"]
    landed = bronze.filter(F.col("ticket_number").isNotNull())
    # Only hashes are shuffled for all rows; they also tell where a NULL stands.
    values = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    differ = landed.groupBy("ticket_number").agg(F.min(values).alias("_low"), F.max(values).alias("_high")).filter("_low < _high")
    rows = landed.join(differ.select("ticket_number"), "ticket_number", "left_semi")
    tuples = rows.groupBy("ticket_number", *cols).agg(F.count(F.lit(1)).alias("_n"))
    spread = tuples.groupBy("ticket_number").agg(
        F.count(F.lit(1)).alias("versions"),
        *[(F.min(F.struct(F.col(c))) != F.max(F.struct(F.col(c)))).alias(f"_d_{c}") for c in cols],
    ).filter(F.col("versions") >= 2)
    runs = rows.groupBy("ticket_number").agg(F.count_distinct("run_id").alias("runs"))
    differing = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(cols)]))
    return spread.join(runs, "ticket_number", "inner").select(
        "ticket_number", "versions", "runs", differing.alias("differing_columns")
    )
