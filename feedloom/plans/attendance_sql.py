"""DuckDB reference queries for the attendance jobs."""

from feedloom.functions.duckdb_sql import (
    LATEST_DELIVERY_ORDER,
    blank,
    day_first_time,
    latest_per_key,
    whole_number,
)
from feedloom.plans.accounting_sql import records

LINES = f"""
    SELECT *, {whole_number("(record ->> 'FaceId')")} AS face_id,
        record ->> 'FacePersonId' AS face_person_id,
        {day_first_time("(record ->> 'CheckinTimeStr')")} AS checkin_datetime,
        CASE WHEN {blank("line_text")} THEN 'blank'
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN face_id IS NULL THEN 'face_id'
            WHEN face_person_id IS NULL THEN 'face_person_id'
            WHEN checkin_datetime IS NULL THEN 'checkin_time' END AS reason
    FROM (
        SELECT DISTINCT *, if(json_valid(line_text), line_text, NULL)::JSON AS record
        FROM checkin_lines
    )
"""

INVALID_LINES = f"""
    SELECT seq, fetched_at, file_path, reason, line_text FROM ({LINES}) WHERE reason IS NOT NULL
"""

CURATED_CHECKINS = f"""
    SELECT face_id, face_person_id, checkin_datetime,
        first(record ->> 'EmployeeCode' ORDER BY {LATEST_DELIVERY_ORDER}) AS employee_code,
        first(record ->> 'EmployeeIdStr' ORDER BY {LATEST_DELIVERY_ORDER}) AS employee_id,
        first(record ->> 'EmployeeName' ORDER BY {LATEST_DELIVERY_ORDER}) AS employee_name,
        min(fetched_at) AS inserted_datetime
    FROM ({LINES}) WHERE reason IS NULL GROUP BY ALL
"""

_EMPLOYEE_RECORDS = records("employees", "answer -> 'Data'")
_PICTURE = "coalesce(nullif(record ->> 'Avatar', ''), nullif(record ->> 'FaceUrl', ''))"

CURATED_EMPLOYEES = f"""
    SELECT record ->> 'EmployeeCode' AS employee_code, record ->> 'Name' AS name,
        record ->> 'Mobile' AS mobile, record ->> 'Email' AS email,
        record ->> 'Address' AS address, record ->> 'Gender' AS gender,
        record ->> 'CreatedBy' AS created_by, record ->> 'CreatedDate' AS created_date,
        if({_PICTURE} LIKE 'http%', '', 'https://gate.example') || {_PICTURE} AS avatar,
        fetched_at AS ingested_at
    FROM {latest_per_key(_EMPLOYEE_RECORDS, "record ->> 'EmployeeCode'", f"{LATEST_DELIVERY_ORDER}, place DESC")}
    WHERE NOT {blank("employee_code")}
"""
