"""Reference DuckDB SQL queries that define the expected output of the exact reports."""

from ledgerflow.sources.sql import ACCOUNT_CODE, LINE_KEY_LIST, SEGMENT_LIST, BASE_CTES

INVOICE_REGISTER = f"""{BASE_CTES}
SELECT interface_line_context, trx_number, count(*) AS line_count,
       count(DISTINCT coalesce(interface_line_attribute1, '')) AS group_count, group_count > 1 AS mixed,
       min(interface_line_attribute2) AS document_number, min(trx_date) AS trx_date,
       if(count(DISTINCT cust_trx_type_id) = 1, min(cust_trx_type_id), NULL) AS cust_trx_type_id,
       if(count(DISTINCT orig_system_bill_customer_id) = 1, min(orig_system_bill_customer_id), NULL) AS cust_account_id,
       coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity, coalesce(sum(amount), 0) AS amount
FROM lines WHERE trx_number IS NOT NULL GROUP BY 1, 2"""

RECEIVABLES_AGING = f"""{BASE_CTES}
SELECT orig_system_bill_customer_id AS cust_account_id,
       coalesce(sum(amount) FILTER (overdue < 1), 0) AS not_due,
       coalesce(sum(amount) FILTER (overdue > 0 AND overdue <= 30), 0) AS days_1_30,
       coalesce(sum(amount) FILTER (overdue > 30 AND overdue <= 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (overdue > 60 AND overdue <= 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (overdue > 90), 0) AS days_over_90,
       coalesce(sum(amount) FILTER (trx_date IS NULL), 0) AS undated, coalesce(sum(amount), 0) AS total
FROM (
    SELECT *, DATE '2023-08-01' - (trx_date::DATE + coalesce(due_days, 0)) AS overdue
    FROM lines LEFT JOIN (FROM payment_terms QUALIFY count(*) OVER (PARTITION BY term_id) = 1) USING (term_id)
)
GROUP BY 1"""

CUSTOMER_STATEMENTS = f"""{BASE_CTES}
SELECT *, row_number() OVER statement AS entry_number, sum(amount) OVER statement AS balance
FROM (
    SELECT orig_system_bill_customer_id AS cust_account_id, interface_line_context, trx_number,
           min(trx_date) AS trx_date, coalesce(sum(amount), 0) AS amount
    FROM lines WHERE orig_system_bill_customer_id IS NOT NULL AND trx_number IS NOT NULL GROUP BY 1, 2, 3
)
WINDOW statement AS (
    PARTITION BY cust_account_id ORDER BY trx_date NULLS LAST, trx_number, interface_line_context NULLS LAST)"""

MONETARY_UNIT_SAMPLE = f"""{BASE_CTES},
invoices AS (
    SELECT *, sum(book_value) OVER (ORDER BY trx_number) AS cumulative_value
    FROM (SELECT trx_number, coalesce(sum(abs(amount)), 0) AS book_value FROM posted GROUP BY 1)
    WHERE trx_number IS NOT NULL
),
points AS (SELECT unnest(range(5000, ceil(max(cumulative_value))::BIGINT + 1, 10000)) AS point FROM invoices)
SELECT trx_number, book_value, cumulative_value, count(*) AS hits
FROM invoices JOIN points ON point > cumulative_value - book_value AND point <= cumulative_value GROUP BY ALL"""

LEDGER_JOURNAL = f"""{BASE_CTES}
SELECT *, sum(credit - debit) OVER (PARTITION BY account ORDER BY period NULLS LAST) AS balance
FROM (
    SELECT {ACCOUNT_CODE} AS account, date_trunc('month', gl_date)::DATE AS period, count(*) AS entry_count,
           coalesce(sum(-amount) FILTER (amount < 0), 0) AS debit,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS credit
    FROM revenue
    LEFT JOIN (SELECT {LINE_KEY_LIST}, min(gl_date) AS gl_date FROM lines GROUP BY ALL) USING ({LINE_KEY_LIST})
    GROUP BY 1, 2
)"""

REVENUE_ROLLUP = f"""{BASE_CTES}
SELECT (3 - grouping(period) - grouping(type_class) - grouping(cust_trx_type_id))::INT AS depth,
       period, type_class, cust_trx_type_id, count(*) AS line_count,
       count(DISTINCT (interface_line_context, trx_number)) FILTER (trx_number IS NOT NULL) AS invoice_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS billed,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS credited,
       billed - credited AS net
FROM (
    SELECT *, date_trunc('month', gl_date)::DATE AS period
    FROM lines LEFT JOIN (FROM types QUALIFY count(*) OVER (PARTITION BY cust_trx_type_id) = 1) USING (cust_trx_type_id)
)
GROUP BY ROLLUP (period, type_class, cust_trx_type_id)"""

RIGHTS_REVENUE = f"""{BASE_CTES}
SELECT quarter_start, rights, segment5, coalesce(rights = '550' AND segment5 = '1210', false) AS revenue_share,
       count(*) AS line_count, count(DISTINCT inventory_item_id) AS item_count,
       coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT l.*, date_trunc('quarter', gl_date)::DATE AS quarter_start, c.segment5,
           if(r.inventory_item_id IS NULL, '1', worldwide_rights) AS rights
    FROM posted l
    LEFT JOIN sole_rights r ON r.inventory_item_id = l.inventory_item_id
    LEFT JOIN sole_costs c ON c.inventory_item_id = l.inventory_item_id
)
GROUP BY 1, 2, 3"""

TOP_ITEMS_BY_MONTH = f"""{BASE_CTES},
ranked AS (
    SELECT period, inventory_item_id,
           row_number() OVER (PARTITION BY period ORDER BY amount DESC, inventory_item_id) AS item_rank,
           quantity, amount
    FROM (
        SELECT date_trunc('month', gl_date)::DATE AS period, inventory_item_id,
               coalesce(sum(quantity), 0)::DECIMAL(28,4) AS quantity, coalesce(sum(amount), 0) AS amount
        FROM lines WHERE gl_date IS NOT NULL AND inventory_item_id IS NOT NULL GROUP BY 1, 2
    )
)
SELECT this.*, earlier.item_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.inventory_item_id = this.inventory_item_id AND earlier.period + INTERVAL 1 MONTH = this.period
WHERE this.item_rank <= 10"""

ITEM_ABC_CLASSES = f"""{BASE_CTES}
SELECT inventory_item_id, amount, item_rank, if(amount > 0, reached::DOUBLE / whole::DOUBLE, NULL) AS cumulative_share,
       CASE WHEN amount <= 0 THEN 'C' WHEN 100 * (reached - amount) < 80 * whole THEN 'A'
            WHEN 100 * (reached - amount) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS item_rank, sum(amount) OVER best_first AS reached,
           sum(greatest(amount, 0)) OVER () AS whole
    FROM (SELECT inventory_item_id, coalesce(sum(amount), 0) AS amount FROM lines GROUP BY 1)
    WHERE inventory_item_id IS NOT NULL
    WINDOW best_first AS (ORDER BY amount DESC, inventory_item_id)
)"""

POSTED_PRICE_HISTORY = f"""{BASE_CTES},
days AS (
    SELECT orig_system_bill_customer_id AS cust_account_id, inventory_item_id, creation_date::DATE AS day,
           max(unit_selling_price) AS price, count(*) AS n
    FROM lines
    WHERE cust_account_id IS NOT NULL AND inventory_item_id IS NOT NULL AND creation_date IS NOT NULL
      AND unit_selling_price IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT cust_account_id, inventory_item_id, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY cust_account_id, inventory_item_id ORDER BY min(day)) AS valid_to,
       price, sum(n)::BIGINT AS line_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_account_id, inventory_item_id ORDER BY day)
            - row_number() OVER (PARTITION BY cust_account_id, inventory_item_id, price ORDER BY day) AS island
    FROM days
)
GROUP BY cust_account_id, inventory_item_id, price, island"""

ITEM_RETURN_RATES = f"""{BASE_CTES}
SELECT *, (sum(sold) OVER recent)::DECIMAL(28,4) AS sold_3m, (sum(returned) OVER recent)::DECIMAL(28,4) AS returned_3m,
       returned_3m::DOUBLE / nullif(sold_3m, 0)::DOUBLE AS return_rate
FROM (
    SELECT inventory_item_id, date_trunc('month', invoice_cm_date)::DATE AS period,
           sum(greatest(quantity, 0))::DECIMAL(28,4) AS sold, sum(greatest(-quantity, 0))::DECIMAL(28,4) AS returned
    FROM feed JOIN sole_items USING (item_key) WHERE invoice_cm_date IS NOT NULL AND quantity <> 0 GROUP BY 1, 2
)
WINDOW recent AS (PARTITION BY inventory_item_id ORDER BY period RANGE INTERVAL 2 MONTHS PRECEDING)"""

MATCH_CREDITS_TO_SALES = f"""{BASE_CTES},
sales AS (FROM feed WHERE quantity > 0 AND invoice_cm_date IS NOT NULL),
last_on_order AS (
    FROM sales
    QUALIFY sequence_no = max(sequence_no) OVER (PARTITION BY customer, item_key, cust_po_number, invoice_cm_date)
),
last_of_all AS (
    FROM sales QUALIFY sequence_no = max(sequence_no) OVER (PARTITION BY customer, item_key, invoice_cm_date)
)
SELECT c.sequence_no,
       CASE WHEN o.sequence_no IS NOT NULL THEN 'same_order' WHEN a.sequence_no IS NOT NULL THEN 'latest_sale'
            ELSE 'none' END AS match_kind,
       coalesce(o.sequence_no, a.sequence_no) AS sale_sequence_no,
       (c.invoice_cm_date::DATE - coalesce(o.invoice_cm_date, a.invoice_cm_date)::DATE)::INT AS days_between,
       abs(c.quantity) > coalesce(o.quantity, a.quantity) AS exceeds_sale
FROM (FROM feed WHERE quantity < 0) c
ASOF LEFT JOIN last_on_order o ON o.customer = c.customer AND o.item_key = c.item_key
    AND o.cust_po_number = c.cust_po_number AND c.invoice_cm_date >= o.invoice_cm_date
ASOF LEFT JOIN last_of_all a
    ON a.customer = c.customer AND a.item_key = c.item_key AND c.invoice_cm_date >= a.invoice_cm_date"""

ALLOCATE_RETURNS_FIFO = f"""{BASE_CTES},
stretches AS MATERIALIZED (
    SELECT customer, item_key, sequence_no, quantity,
           sum(abs(quantity)) OVER (PARTITION BY customer, item_key, sign(quantity)
                                    ORDER BY invoice_cm_date NULLS LAST, sequence_no) AS high,
           high - abs(quantity) AS low
    FROM feed WHERE quantity <> 0 AND customer IS NOT NULL AND item_key IS NOT NULL
),
taken AS MATERIALIZED (
    SELECT r.sequence_no AS return_sequence_no, s.sequence_no AS sale_sequence_no,
           (least(r.high, s.high) - greatest(r.low, s.low))::DECIMAL(18,4) AS units
    FROM stretches r JOIN stretches s USING (customer, item_key)
    WHERE r.quantity < 0 AND s.quantity > 0 AND r.low < s.high AND s.low < r.high
)
FROM taken UNION ALL
SELECT sequence_no, NULL, (-quantity - coalesce(sum(units), 0))::DECIMAL(18,4) AS left_over
FROM stretches LEFT JOIN taken ON return_sequence_no = sequence_no WHERE quantity < 0
GROUP BY sequence_no, quantity HAVING left_over > 0"""

_DUE_SEGMENTS = ", ".join(
    f"{'r' if n in (1, 2, 9) else 'c'}.segment{n}" for n in range(1, 11)
)
_ACCOUNT_SEGMENTS = ", ".join(f"account[{n}] AS segment{n}" for n in range(1, 11))
RECLASSIFY_POSTED_REVENUE = f"""{BASE_CTES},
moves AS (
    SELECT date_trunc('month', gl_date)::DATE AS period, d.amount, stored, [{_DUE_SEGMENTS}] AS due
    FROM (SELECT {LINE_KEY_LIST}, amount, [{SEGMENT_LIST}] AS stored FROM revenue WHERE amount IS NOT NULL) d
    JOIN (FROM posted QUALIFY count(*) OVER (PARTITION BY {LINE_KEY_LIST}) = 1) l USING ({LINE_KEY_LIST})
    JOIN sole_costs c USING (inventory_item_id)
    JOIN sole_revenue r ON r.cust_trx_type_id =
        if(l.cust_trx_type_id IN (1150, 1145, 1143), [1150, 1145, 1143], [1122, 1014, 1013])
        [CASE c.segment10 WHEN '21' THEN 1 WHEN '30' THEN 2 ELSE 3 END]
    WHERE l.cust_trx_type_id IN (1150, 1145, 1143, 1122, 1014, 1013) AND stored IS DISTINCT FROM due
)
SELECT period, {_ACCOUNT_SEGMENTS}, count(*) AS move_count, sum(leaving) AS moved_out, sum(entering) AS moved_in,
       moved_in - moved_out AS adjustment
FROM (
    SELECT period, stored AS account, amount AS leaving, 0 AS entering FROM moves
    UNION ALL SELECT period, due, 0, amount FROM moves
)
GROUP BY period, account"""
