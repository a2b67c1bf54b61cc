"""DuckDB SQL reference queries that define the expected results of the exact audits."""

from ledgerflow.plans.posting_sql import build_validation_ctes
from ledgerflow.sources.sql import (
    ATTRIBUTE_LIST,
    DOCUMENT_LIST,
    LINE_KEY_LIST,
    DEFAULT_CUSTOMER_FILTER,
    SEGMENT_LIST,
    BASE_CTES,
    item_key_sql,
)

STUCK_FEED_ROWS = f"""{BASE_CTES}
SELECT sequence_no,
       CASE WHEN process_flag IS DISTINCT FROM 'I' THEN 'bad_flag'
            WHEN NOT coalesce({DEFAULT_CUSTOMER_FILTER}, false) THEN 'bad_customer'
            WHEN quantity = 0 THEN NULL
            WHEN invoice_cm_number IS NULL THEN 'no_document_number'
            WHEN invoice_cm_type_description IS NULL THEN 'no_document_type' END AS reason,
       (DATE '2024-01-01' - loaded_at::DATE)::INT AS age_days
FROM feed
WHERE coalesce(trim(process_flag, ' '), '') IN ('I', 'i', '') AND reason IS NOT NULL
  AND (customer IS NULL OR regexp_full_match(regexp_replace(customer, '[^0-9]', '', 'g'), '0*222995'))"""

RESENT_FEED_LINES = f"""{BASE_CTES}
SELECT sequence_no, first(sequence_no) OVER content AS original_sequence_no,
       (epoch_us(loaded_at) - epoch_us(first(loaded_at) OVER content)) // 1000000 AS delay_seconds,
       coalesce(process_flag = 'I' AND first(process_flag) OVER content IN ('Y', 'I'), false) AS billing_risk
FROM feed WHERE invoice_cm_number IS NOT NULL
WINDOW content AS (
    PARTITION BY {DOCUMENT_LIST}, code, invoice_cm_date, quantity, cust_po_number ORDER BY loaded_at, sequence_no)
QUALIFY row_number() OVER content > 1"""

LATE_FEED_LINES = f"""{BASE_CTES}
SELECT sequence_no, (day - min(day) OVER document)::INT AS days_late,
       (dense_rank() OVER document)::INT AS arrival_number,
       (day - max(day) OVER (document RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))::INT
           AS days_since_previous,
       date_diff('month', min(day) OVER document, day) > 0 AS crosses_month
FROM (SELECT *, loaded_at::DATE AS day FROM feed)
WHERE customer || invoice_cm_number || invoice_cm_type_description IS NOT NULL
WINDOW document AS (PARTITION BY {DOCUMENT_LIST} ORDER BY day)
QUALIFY arrival_number > 1"""

PARTLY_POSTED_DOCUMENTS = f"""{BASE_CTES},
counted AS (
    FROM feed
    WHERE quantity IS DISTINCT FROM 0 AND customer || invoice_cm_number || invoice_cm_type_description IS NOT NULL
),
top_errors AS (
    SELECT {DOCUMENT_LIST}, error_msg AS top_error FROM counted WHERE process_flag = 'E' AND error_msg IS NOT NULL
    GROUP BY 1, 2, 3, 4 QUALIFY row_number() OVER (PARTITION BY {DOCUMENT_LIST} ORDER BY count(*) DESC, error_msg) = 1
)
SELECT {DOCUMENT_LIST}, count(*) FILTER (process_flag = 'Y') AS done_rows,
       count(*) FILTER (process_flag = 'E') AS rejected_rows, count(*) FILTER (process_flag = 'I') AS pending_rows,
       coalesce(sum(quantity) FILTER (process_flag IN ('E', 'I')), 0)::DECIMAL(28,4) AS unbilled_quantity,
       min(loaded_at) FILTER (process_flag IN ('E', 'I')) AS waiting_since, top_error
FROM counted LEFT JOIN top_errors USING ({DOCUMENT_LIST})
GROUP BY ALL HAVING done_rows > 0 AND rejected_rows + pending_rows > 0"""

REJECTION_BACKLOG_AGING = f"""{BASE_CTES}
SELECT customer, error_msg, count(*) FILTER (age <= 90) AS rows_to_90,
       count(*) FILTER (age > 90 AND age <= 180) AS rows_to_180,
       count(*) FILTER (age > 180 AND age <= 270) AS rows_to_270,
       count(*) FILTER (age > 270) AS rows_older, max(age)::INT AS oldest_days,
       count(DISTINCT (invoice_cm_number, invoice_cm_type_description))
           FILTER (invoice_cm_number || invoice_cm_type_description IS NOT NULL) AS document_count
FROM (SELECT *, DATE '2024-01-01' - loaded_at::DATE AS age FROM feed WHERE process_flag = 'E') GROUP BY ALL"""

QUANTITY_OUTLIERS = f"""{BASE_CTES},
sizes AS (SELECT sequence_no, item_key, abs(quantity) AS units FROM feed WHERE quantity <> 0),
medians AS (
    SELECT item_key, list(units ORDER BY units)[(count(*) + 1) // 2] AS median_units
    FROM sizes GROUP BY 1 HAVING count(*) >= 10
),
spreads AS (
    SELECT item_key, median_units,
           list_sort(list(abs(units - median_units)))[(count(*) + 1) // 2]::DECIMAL(18,4) AS deviation
    FROM sizes JOIN medians USING (item_key) GROUP BY 1, 2
)
SELECT sequence_no, item_key, units, median_units, deviation FROM sizes JOIN spreads USING (item_key)
WHERE units - median_units > 10 * greatest(deviation, 1)::DECIMAL(28,4)"""

PROFILE_FEED_COLUMNS = f"""{BASE_CTES},
cells AS (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month, column_name, value
    FROM feed_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        customer_number, process_flag, invoice_cm_number, invoice_cm_type_description, item_number, cust_po_number))
),
tops AS (
    SELECT load_month, column_name, value AS top_value, count(*) AS top_count FROM cells WHERE value IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY load_month, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT load_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(*) FILTER (regexp_matches(value, '[^ -~]')) AS unusual_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, top_value, top_count
FROM cells LEFT JOIN tops USING (load_month, column_name) GROUP BY ALL"""

AMBIGUOUS_LOOKUP_KEYS = f"""{BASE_CTES}
SELECT lookup, lookup_key, count(*) AS row_count
FROM (
    SELECT 'document_type' AS lookup, feed_type AS lookup_key FROM mapping
    UNION ALL SELECT 'type_name', upper(type_name) FROM type_rows
    UNION ALL SELECT 'type_id', cust_trx_type_id::VARCHAR FROM type_rows
    UNION ALL SELECT 'item_code', item_key FROM keyed_catalog
    UNION ALL SELECT 'item_cost', inventory_item_id::VARCHAR FROM cost_rows
    UNION ALL SELECT 'item_rights', inventory_item_id::VARCHAR FROM rights_rows
    UNION ALL SELECT 'price', item_code FROM general_prices
)
WHERE lookup_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

ITEM_READINESS = f"""{BASE_CTES}
SELECT *, unique_code AND reachable AND has_cost_account AND has_price AS ready
FROM (
    SELECT DISTINCT inventory_item_id, item_code,
           EXISTS (FROM sole_items s WHERE s.item_key = k.item_key) AS unique_code,
           coalesce({item_key_sql("item_key")} = item_key, false) AS reachable,
           inventory_item_id IN (SELECT inventory_item_id FROM sole_costs) AS has_cost_account,
           EXISTS (FROM sole_prices p WHERE p.item_code = k.item_code AND price IS NOT NULL) AS has_price
    FROM keyed_catalog k
)"""

RANK_MASTER_DATA_FIXES = f"""{build_validation_ctes()}
SELECT *, row_number() OVER worst_first AS fix_rank,
       sum(blocked_lines) OVER worst_first / sum(blocked_lines) OVER () AS cumulative_share
FROM (
    SELECT error_msg, item_key, count(*) AS blocked_lines, count(DISTINCT ({DOCUMENT_LIST})) AS blocked_documents,
           coalesce(sum(abs(quantity)), 0)::DECIMAL(28,4) AS blocked_units, min(loaded_at) AS waiting_since
    FROM judged
    WHERE error_msg IN ('Invalid Item', 'Error in getting Accounting Segments From Item', '-Price Not set')
    GROUP BY ALL
)
WINDOW worst_first AS (ORDER BY blocked_lines DESC, error_msg, item_key NULLS LAST)"""

# A single edit leaves one half of a code unchanged, so a prefix/suffix prefilter avoids most Levenshtein calls.
SUGGEST_ITEM_MATCHES = f"""{BASE_CTES},
unknown_keys AS (
    SELECT item_key, count(*) AS feed_rows, upper(regexp_replace(item_key, '[^A-Za-z0-9]', '', 'g')) AS sent
    FROM feed ANTI JOIN keyed_catalog USING (item_key) WHERE item_key IS NOT NULL GROUP BY item_key
),
known_codes AS (
    SELECT DISTINCT inventory_item_id, item_code, upper(regexp_replace(item_code, '[^A-Za-z0-9]', '', 'g')) AS listed
    FROM keyed_catalog
),
nearest AS (
    SELECT item_key, item_code, inventory_item_id, levenshtein(sent, listed)::INT AS distance
    FROM unknown_keys JOIN known_codes ON CASE
        WHEN starts_with(listed, sent[:length(sent) // 2]) OR ends_with(listed, sent[length(sent) // 2 + 1:])
        THEN levenshtein(sent, listed) <= 1 END
    WHERE sent <> '' AND listed <> ''
    QUALIFY distance = min(distance) OVER (PARTITION BY item_key)
)
SELECT item_key, feed_rows, min(distance) AS distance, count(distance) AS candidate_count, min(item_code) AS item_code,
       first(inventory_item_id ORDER BY item_code, inventory_item_id) AS inventory_item_id
FROM unknown_keys LEFT JOIN nearest USING (item_key) GROUP BY 1, 2"""

DISCOVER_ITEM_SUFFIXES = f"""{BASE_CTES}
SELECT code[-3:] AS suffix, count(*) AS unmatched_rows, count(inventory_item_id) AS recoverable_rows,
       count(DISTINCT inventory_item_id) AS item_count,
       min(loaded_at) FILTER (inventory_item_id IS NOT NULL) AS first_seen,
       recoverable_rows / unmatched_rows AS recovery_rate
FROM (FROM feed ANTI JOIN keyed_catalog USING (item_key)) LEFT JOIN sole_items i ON i.item_key = code[:-4]
WHERE length(code) > 3 GROUP BY 1 HAVING recoverable_rows > 0"""

RECONCILE_LINES_DISTRIBUTIONS = f"""{BASE_CTES},
l AS (SELECT [{ATTRIBUTE_LIST}] AS key, count(*) AS n, sum(amount) AS amount FROM posted GROUP BY 1),
d AS (
    SELECT [{ATTRIBUTE_LIST}] AS key, count(*) AS n, sum(amount) AS amount FROM revenue
    WHERE interface_line_context = 'E1 TRANSACTIONS' GROUP BY 1
)
SELECT key[1] AS interface_line_attribute1, key[2] AS interface_line_attribute2, key[3] AS interface_line_attribute3,
       coalesce(l.n, 0) AS line_count, coalesce(d.n, 0) AS distribution_count, l.amount AS line_amount,
       d.amount AS distribution_amount,
       CASE WHEN d.n IS NULL THEN 'no_distribution' WHEN l.n IS NULL THEN 'no_line' WHEN l.n + d.n > 2 THEN 'repeated'
            WHEN l.amount IS DISTINCT FROM d.amount THEN 'amount_differs' ELSE 'ok' END AS status
FROM l FULL JOIN d USING (key)"""

RECONCILE_FEED_TO_INVOICES = f"""{BASE_CTES},
f AS (
    SELECT coalesce(invoice_cm_number, '') AS number, count(*) AS n, sum(quantity) AS units FROM feed
    WHERE process_flag = 'Y' AND {DEFAULT_CUSTOMER_FILTER} AND quantity IS DISTINCT FROM 0 GROUP BY 1
),
l AS (
    SELECT coalesce(interface_line_attribute2, '') AS number, count(*) AS n, sum(quantity) AS units
    FROM posted GROUP BY 1
)
SELECT nullif(number, '') AS document_number, coalesce(f.n, 0) AS feed_rows, coalesce(l.n, 0) AS line_rows,
       coalesce(f.units, 0)::DECIMAL(28,4) AS feed_quantity, coalesce(l.units, 0)::DECIMAL(28,4) AS line_quantity,
       CASE WHEN l.n IS NULL THEN 'not_invoiced' WHEN f.n IS NULL THEN 'not_in_feed'
            WHEN f.n <> l.n THEN 'count_differs'
            WHEN feed_quantity <> line_quantity THEN 'quantity_differs' ELSE 'ok' END AS status
FROM f FULL JOIN l USING (number)"""

QUARANTINE_INTERFACE_LINES = f"""{BASE_CTES},
counted AS (
    SELECT *, list_count([{LINE_KEY_LIST}]) = 4 AS has_key, count(*) OVER (PARTITION BY {LINE_KEY_LIST}) AS copies
    FROM lines
)
FROM (
    SELECT {LINE_KEY_LIST}, trx_number, amount, concat_ws(',',
        CASE WHEN trx_number IS NULL OR trx_date IS NULL OR NOT has_key THEN 'missing_value' END,
        CASE WHEN has_key AND copies > 1 THEN 'repeated_key' END,
        CASE WHEN NOT EXISTS (FROM types t WHERE t.cust_trx_type_id = l.cust_trx_type_id) THEN 'unknown_type' END,
        CASE WHEN NOT EXISTS (FROM catalog c WHERE c.inventory_item_id = l.inventory_item_id) THEN 'unknown_item' END,
        CASE WHEN NOT EXISTS (FROM accounts WHERE cust_account_id = orig_system_bill_customer_id)
             THEN 'unknown_customer' END,
        CASE WHEN amount IS DISTINCT FROM quantity::DECIMAL(28,4) * unit_selling_price THEN 'wrong_amount' END,
        CASE WHEN term_id IS NOT NULL
              AND cust_trx_type_id IN (SELECT cust_trx_type_id FROM types WHERE type_class = 'CM')
             THEN 'term_on_credit' END) AS reasons
    FROM counted l
) WHERE reasons <> ''"""

INVOICE_NUMBER_GAPS = f"""{BASE_CTES},
gaps AS (
    SELECT trx_number + 1 AS gap_start, lead(trx_number) OVER (ORDER BY trx_number) - 1 AS gap_end
    FROM (SELECT DISTINCT trx_number FROM posted) QUALIFY gap_end >= gap_start
),
first_numbers AS (
    SELECT DISTINCT try_cast(split_part(interface_line_attribute1, '-', 1) AS BIGINT) AS number FROM posted
    WHERE regexp_matches(interface_line_attribute1, '^[0-9]{{1,18}}-')
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_count, count(number) AS retired_count,
       missing_count - retired_count AS unexplained_count
FROM gaps LEFT JOIN first_numbers ON number BETWEEN gap_start AND gap_end GROUP BY 1, 2"""

DOUBLE_BILLED_LINES = f"""{BASE_CTES}
SELECT interface_line_attribute2 AS document_number, inventory_item_id, quantity, trx_date, purchase_order,
       count(DISTINCT trx_number) AS invoice_count, min(trx_number) FILTER (run = 1) AS first_trx_number,
       count(*) FILTER (run > 1) AS excess_rows, coalesce(sum(amount) FILTER (run > 1), 0) AS excess_amount
FROM (
    SELECT *, rank() OVER (PARTITION BY interface_line_attribute2, inventory_item_id, quantity, trx_date, purchase_order
                           ORDER BY creation_date) AS run
    FROM posted
    WHERE interface_line_attribute2 IS NOT NULL AND inventory_item_id IS NOT NULL AND trx_number IS NOT NULL
      AND creation_date IS NOT NULL
)
GROUP BY ALL HAVING invoice_count > 1 AND excess_rows > 0"""

AUDIT_POSTED_ROUTING = f"""{BASE_CTES}
SELECT inventory_item_id, cust_trx_type_id AS posted_type_id,
       if(cust_trx_type_id IN (1150, 1145, 1143), [1150, 1145, 1143], [1122, 1014, 1013])
           [CASE segment10 WHEN '21' THEN 1 WHEN '30' THEN 2 ELSE 3 END]::BIGINT AS expected_type_id,
       count(*) AS line_count, count(DISTINCT trx_number) AS invoice_count, coalesce(sum(amount), 0) AS amount
FROM posted JOIN sole_costs USING (inventory_item_id)
WHERE cust_trx_type_id IN (1150, 1145, 1143, 1122, 1014, 1013) AND cust_trx_type_id <> expected_type_id
GROUP BY 1, 2, 3"""

UNKNOWN_REVENUE_ACCOUNTS = f"""{BASE_CTES}
SELECT {SEGMENT_LIST}, count(*) AS distribution_count, count(DISTINCT interface_line_attribute2) AS document_count,
       coalesce(sum(amount), 0) AS amount
FROM revenue ANTI JOIN (SELECT [{SEGMENT_LIST}] AS listed FROM chart) ON listed IS NOT DISTINCT FROM [{SEGMENT_LIST}]
GROUP BY ALL"""
