"""DuckDB reference queries for the expected output of the CRM jobs."""

from feedloom.functions.duckdb_sql import (
    instant,
    latest_per_key,
    is_non_empty,
    number,
    whole_number,
)

CONTACTS = "(FROM crm_objects WHERE object_type = 'contacts')"
REACHABLE = f"""({is_non_empty("properties['email']")} OR {is_non_empty("properties['phone']")})"""
CREATED = instant("properties['createdate']")
MODIFIED = instant("properties['hs_lastmodifieddate']")

_CONTACT_MODIFIED = instant("properties['lastmodifieddate']")
_DAILY_CONTACTS = f"""(
    FROM {CONTACTS} WHERE {REACHABLE} AND {_CONTACT_MODIFIED}::DATE = fetched_at::DATE - 1)"""

CURATED_CONTACTS = f"""
    SELECT object_id AS id, 'https://crm.example/contact/' || object_id AS link,
        properties['firstname'] AS full_name, properties['email'] AS email,
        properties['phone'] AS phone, properties['d_o_b'] AS date_of_birth,
        properties['truongdaihoc'] AS school, properties['chuyen_nganh_hoc'] AS major,
        properties['loai_hinh_cong_ty'] AS company_type, properties['vi_tri_cong_tac'] AS position,
        properties['cap_bac'] AS level, properties['chuong_trinh_hoc'] AS study_area,
        properties['b_n_thu_c_truong_nao'] AS area, properties['lifecyclestage'] AS lifecycle_stage,
        {instant("created_at")} AS created_datetime, {_CONTACT_MODIFIED} AS updated_datetime,
        fetched_at AS ingested_at
    FROM {latest_per_key(_DAILY_CONTACTS, "object_id")}
"""

BACKFILLED_CONTACTS = f"""
    SELECT object_id AS id,
        if(object_id IN (SELECT object_id FROM {_DAILY_CONTACTS}), 'update', 'insert') AS action,
        properties['firstname'] AS full_name, properties['email'] AS email,
        properties['phone'] AS phone, {instant("created_at")} AS created_datetime,
        {_CONTACT_MODIFIED} AS updated_datetime
    FROM {latest_per_key(CONTACTS, "object_id")}
    WHERE {REACHABLE} AND {CREATED}::DATE BETWEEN '2024-09-01' AND '2025-04-30'
"""


def _select_matching_contacts(lookups: str) -> str:
    """Build a subquery of contacts with the expected association type and their index (`place`)."""
    return f"""(
        SELECT object_type, from_id AS object_id, fetched_at, seq, place,
            target.to_object_id::VARCHAR AS contact
        FROM (SELECT *, unnest(targets) AS target, generate_subscripts(targets, 1) AS place
            FROM {lookups})
        WHERE contact IS NOT NULL AND list_contains(
            [kind.type_id FOR kind IN target.association_types],
            CASE object_type WHEN 'deals' THEN 3 WHEN 'tickets' THEN 16 ELSE 98 END))"""


def _with_contact(object_type: str, columns: str, source: str = "crm_objects") -> str:
    versions = f"""(
        SELECT *, first(created_at) OVER (PARTITION BY object_id ORDER BY fetched_at, seq) AS born
        FROM {source} WHERE object_type = '{object_type}')"""
    join_keys = "object_type, object_id, fetched_at"
    return f"""
        SELECT object_id AS id, {columns},
            coalesce(contact, associations.contacts.results[1].id) AS contact_id,
            {instant("born")} AS created_datetime, {MODIFIED} AS updated_datetime
        FROM {latest_per_key(versions, "object_id")}
        LEFT JOIN {latest_per_key(_select_matching_contacts("crm_associations"), join_keys, "seq DESC, place DESC")}
            USING ({join_keys})
    """


CURATED_TICKETS = _with_contact(
    "tickets",
    f"""properties['hs_ticket_id'] AS ticket_id, properties['hs_pipeline'] AS workflow,
    properties['hs_ticket_category'] AS category, {CREATED} AS create_date,
    {instant("properties['closed_date']")} AS close_date,
    properties['hs_ticket_priority'] AS priority, properties['source_type'] AS source_type,
    properties['owner_id'] AS ticket_owner, properties['hs_pipeline_stage'] AS ticket_status,
    properties['phan_loai_phan_hoi'] AS problem_category,
    properties['loai_van_de_hoc_vien'] AS student_problem,
    {whole_number("properties['time_to_close']")} AS time_to_close,
    properties['subject'] AS ticket_name""",
)

CURATED_DEALS = _with_contact(
    "deals",
    f"""properties['dealname'] AS deal_name, {number("properties['amount']")} AS amount,
    properties['m_phi_u_thu'] AS contract_code, properties['ngay_bat_dau_hop_dong'] AS start_date,
    properties['ngay_ket_thuc_hop_dong'] AS end_date,
    properties['lop_dang_ky_cloned_'] AS main_registration_class,
    properties['lop_dang_ky_tang_kem'] AS free_registration_class""",
)

CURATED_FEEDBACK = _with_contact(
    "feedback_submissions",
    """properties['dau_khoa___danh_gia_quy_trinh___sap_xep'] AS danh_gia_quy_trinh_sap_xep,
    properties['dau_khoa___danh_gia_cac_yeu_to_dich_vu'] AS danh_gia_chung,
    properties['dau_khoa___thiet_ke_chuong_trinh_va_hinh_thuc_hoc_tap'] AS thiet_ke_chuong_trinh,
    properties['dau_khoa___danh_gia_giang_vien'] AS danh_gia_giang_vien,
    properties['dau_khoa___diem_an_tuong'] AS diem_an_tuong""",
)


def _select_linked_records(source: str) -> str:
    object_types = ("tickets", "deals", "feedback_submissions")
    return " UNION ALL ".join(
        _with_contact(object_type, "object_type", source)
        for object_type in object_types
    )


RELOADED_RECORDS = f"""
    WITH stored AS ({_select_linked_records("(FROM crm_objects WHERE fetched_at < '2025-05-24')")}),
    reloaded AS (
        SELECT *, CASE WHEN updated_datetime::DATE = '2025-05-24' THEN 'day'
            WHEN date_trunc('hour', updated_datetime) = '2025-05-31 23:00:00' THEN 'hour'
            END AS mode
        FROM ({_select_linked_records(latest_per_key("crm_objects", "object_type, object_id"))})
        WHERE mode IS NOT NULL
    )
    SELECT object_type, id, mode,
        CASE WHEN mode IS NULL THEN 'kept' WHEN stored.id IS NULL THEN 'inserted'
            ELSE 'updated' END AS action,
        if(mode IS NULL, stored.contact_id, reloaded.contact_id) AS contact_id,
        if(stored.id IS NULL, reloaded.created_datetime, stored.created_datetime)
            AS created_datetime,
        if(mode IS NULL, stored.updated_datetime, reloaded.updated_datetime) AS updated_datetime
    FROM stored FULL JOIN reloaded USING (object_type, id)
"""

ATTACHED_CONTACTS = f"""
    SELECT object_type, object_id, count(DISTINCT contact) AS candidates,
        arg_min(contact, place) AS first_contact_id,
        if(candidates > 0, struct_pack(contacts := struct_pack(results := [struct_pack(
            id := arg_max(contact, place), label := object_type[:-2] || '_to_contact')])),
            NULL) AS associations
    FROM (SELECT DISTINCT object_type, object_id FROM crm_objects)
    LEFT JOIN {_select_matching_contacts(latest_per_key("crm_associations", "object_type, from_id"))}
        USING (object_type, object_id)
    WHERE object_type IN ('deals', 'tickets', 'feedback_submissions')
    GROUP BY object_type, object_id
"""

PATCHED_PROPERTIES = """
    WITH entries AS (
        SELECT DISTINCT object_type, object_id, fetched_at, seq,
            unnest(map_keys(properties)) AS property, unnest(map_values(properties)) AS value
        FROM crm_objects
    ),
    writes AS (
        SELECT *, row_number() OVER earlier > 1
            AND value IS DISTINCT FROM lag(value) OVER earlier AS changed
        FROM entries
        WINDOW earlier AS (PARTITION BY object_type, object_id, property ORDER BY fetched_at, seq)
    )
    SELECT object_type, object_id, property, last(value ORDER BY fetched_at, seq) AS value,
        max(fetched_at) AS set_at, count(*) AS writes, count(*) FILTER (changed) AS changes
    FROM writes GROUP BY ALL
"""
