"""The timesheet in DuckDB SQL."""

from feedloom.functions.duckdb_sql import blank
from feedloom.plans.attendance_sql import CURATED_CHECKINS, CURATED_EMPLOYEES

TIMESHEET = f"""
    SELECT employee_code, checkin_datetime::DATE AS work_date, name AS employee_name,
        count(DISTINCT checkin_datetime) AS punches, min(checkin_datetime) AS first_in,
        if(punches > 1, max(checkin_datetime), NULL) AS last_out,
        date_diff('second', first_in, last_out) // 60 AS minutes_present
    FROM ({CURATED_CHECKINS}) LEFT JOIN ({CURATED_EMPLOYEES}) USING (employee_code)
    WHERE NOT {blank("employee_code")}
    GROUP BY employee_code, work_date, name
"""
