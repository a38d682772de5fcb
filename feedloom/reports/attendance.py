"""Working hours from door check-ins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, nullif, to_date

from feedloom.functions.text import is_blank
from feedloom.functions.times import seconds_between
from feedloom.plans.attendance import Checkins, Employees
from feedloom.sources.feeds import Feeds


def build_timesheet(checkins: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the first and last punch per employee and calendar day from the curated tables.

    `last_out` is null for days with a single punch. Unmatched employee codes are kept with a null
    name.
    """
    daily_punches = (
        checkins.where(~is_blank("employee_code"))
        .groupBy("employee_code", to_date("checkin_datetime").alias("work_date"))
        .agg(
            count_distinct("checkin_datetime").alias("punches"),
            F.min("checkin_datetime").alias("first_in"),
            nullif(F.max("checkin_datetime"), F.min("checkin_datetime")).alias(
                "last_out"
            ),
        )
    )
    employee_names = employees.select(
        "employee_code", col("name").alias("employee_name")
    )
    minutes = floor(seconds_between("first_in", "last_out") / 60).cast("bigint")
    return daily_punches.join(employee_names, "employee_code", "left").select(
        "employee_code",
        "work_date",
        "employee_name",
        "punches",
        "first_in",
        "last_out",
        minutes.alias("minutes_present"),
    )


def employee_timesheet(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a daily timesheet per employee from all landed check-ins."""
    feeds = Feeds(spark, feed_dir)
    return build_timesheet(Checkins().compute(feeds), Employees().compute(feeds))
