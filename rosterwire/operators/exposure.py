"""Contact tracing: compute each person's earliest possible exposure date through shared crews."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, shiftright, unix_date

from rosterwire.operators.skew import aggregate_for_skew_join
from rosterwire.schema import LEG_COLUMNS
from rosterwire.workspace import materialize

_CREW_KEY = [*LEG_COLUMNS, "duty_date"]


def _propagate_exposure(duties: DataFrame, exposed: DataFrame) -> DataFrame:
    """Propagate exposure from staff flagged ``new`` to their later crews, and flag dates that are added or move earlier.

    Exposure propagates from person to crew to person, which avoids a pairwise join of crew members.
    """
    frontier = exposed.filter("new").select("staff_code", "exposed_on")
    exposed_crews = duties.join(frontier, "staff_code").filter(
        col("duty_date") > col("exposed_on")
    )
    contacts = duties.join(
        aggregate_for_skew_join(exposed_crews, _CREW_KEY), _CREW_KEY, "left_semi"
    )
    candidates = exposed.withColumn("new", lit(False)).unionByName(
        contacts.select(
            "staff_code", col("duty_date").alias("exposed_on"), lit(True).alias("new")
        )
    )
    # Pack the date and flag into one integer to allow a hash aggregation. On ties, the existing date sorts first.
    earliest = F.min(unix_date("exposed_on") * 2 + col("new").cast("int"))
    return (
        candidates.groupBy("staff_code")
        .agg(earliest.alias("earliest"))
        .select(
            "staff_code",
            date_from_unix_date(shiftright("earliest", 1)).alias("exposed_on"),
            (col("earliest").bitwiseAND(1) == 1).alias("new"),
        )
    )


def earliest_exposure(duties: DataFrame, start_date: date) -> DataFrame:
    """Return ``exposed_on`` per ``staff_code``, seeded with all crews of the first duty date on or after ``start_date``.

    Exposed staff expose their crews on strictly later dates. Each iteration advances one hop,
    so the number of iterations is bounded by the number of duty dates.
    """
    duties = materialize(duties.filter(col("duty_date") >= start_date))
    first_day = duties.agg(F.min("duty_date")).first()[0]
    seed_crews = duties.filter(col("duty_date") == lit(first_day).cast("date"))
    exposed = seed_crews.select(
        "staff_code", col("duty_date").alias("exposed_on"), lit(True).alias("new")
    )
    while not exposed.filter("new").isEmpty():
        exposed = materialize(_propagate_exposure(duties, exposed))
    return exposed.drop("new")
