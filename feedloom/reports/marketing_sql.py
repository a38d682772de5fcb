"""The marketing reports in DuckDB SQL."""

from feedloom.functions.duckdb_sql import latest_per_key, local_time, number, phone_key
from feedloom.plans.sheets_sql import (
    CURATED_LEADS,
    CURATED_SATISFACTION,
    CURATED_SPA_ORDERS,
    CURATED_SPA_PAYMENTS,
)

CONVERSION_BY_SOURCE = f"""
    WITH usable AS (
        SELECT *, {phone_key("sdt")} AS phone FROM ({CURATED_LEADS})
        WHERE phone IS NOT NULL AND ngay_input IS NOT NULL
    )
    SELECT nguon_lead, date_trunc('month', ngay_input)::DATE AS month,
        count(DISTINCT phone) AS leads,
        count(DISTINCT phone) FILTER (ma_don_hang IS NOT NULL) AS converted,
        count(ma_don_hang) AS orders, coalesce(sum(thanh_tien_dh_tlt), 0) AS revenue,
        converted / leads AS conversion_rate
    FROM {latest_per_key("usable", "phone", "ngay_input, sdt")}
    LEFT JOIN (FROM ({CURATED_SPA_ORDERS}) WHERE ma_dv_sp = 'total')
        ON phone = {phone_key("dien_thoai")}
        AND ngay_gio >= ngay_input AND ngay_gio < ngay_input + INTERVAL 30 DAY
    GROUP BY nguon_lead, month
"""

REVENUE_BY_ADVERT = f"""
    WITH touches AS (
        SELECT conversation_id, {local_time("inserted_at")} AS touched_at,
            [ad FOR ad IN ad_ids IF ad IS NOT NULL][1] AS ad_id,
            unnest([{phone_key("p.phone_number")} FOR p IN recent_phone_numbers]) AS touched_phone
        FROM {latest_per_key("chat_conversations", "conversation_id")} WHERE ad_id IS NOT NULL
    ),
    candidates AS (
        FROM (SELECT *, {phone_key("so_dien_thoai")} AS phone FROM ({CURATED_SPA_PAYMENTS}))
        LEFT JOIN touches ON phone = touched_phone
            AND touched_at BETWEEN ngay_gio - INTERVAL 30 DAY AND ngay_gio
    )
    SELECT ad_id, count(*) AS payments, count(DISTINCT phone) AS payers,
        coalesce(sum(so_tien_thanh_toan), 0) AS revenue
    FROM {latest_per_key("candidates", "ma_thanh_toan", "touched_at DESC, conversation_id DESC")}
    GROUP BY ad_id
"""

RATINGS_BY_STAFF = f"""
    SELECT nhan_su, date_trunc('month', dau_thoi_gian)::DATE AS month, count(*) AS answers,
        avg({number("co_so_vat_chat")}) AS co_so_vat_chat,
        avg({number("chat_luong_tu_van")}) AS chat_luong_tu_van,
        avg({number("chat_luong_dich_vu")}) AS chat_luong_dich_vu,
        count(*) FILTER (san_sang_gioi_thieu = 'Có') AS would_recommend
    FROM ({CURATED_SATISFACTION}) GROUP BY nhan_su, month
"""
