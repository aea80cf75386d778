"""DuckDB SQL reference queries for the reports on typed tables, written for clarity over scale.

They define the expected results and serve as a cross-check. Plans that decode records have no
reference query, because DuckDB neither repairs invalid UTF-8 nor parses JSON as orders require.
"""

_ORDERS_CTE = """
    orders AS (
        SELECT *,
               customer.customer_number,
               timezone('UTC', arrived_at)::DATE AS order_day,
               coalesce([line.sku FOR line IN products IF line.sku <> ''], []) AS skus,
               list_contains(skus, '542') AS has_a,
               list_contains(skus, '723') AS has_b,
               CASE WHEN regexp_full_match(
                   created_at,
                   '[0-9]{4}(-[0-9]{2}){2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?'
                       || '(Z|[+-][0-9]{2}:[0-5][0-9])'
               ) THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_time
        FROM (SELECT DISTINCT ON (message_id) * FROM order_history)
        WHERE customer.customer_number <> ''
    )
"""

_BASKET_ITEMS_CTE = f"""
    {_ORDERS_CTE},
    items AS (
        SELECT customer_number, (customer_number, order_day) AS basket, sku,
               list(message_id) AS message_ids
        FROM (SELECT *, unnest(skus) AS sku FROM orders)
        GROUP BY ALL
    ),
    total AS (SELECT count(DISTINCT basket) AS n FROM items)
"""

_HOUSEHOLDS_CTE = f"""
    {_ORDERS_CTE},
    contacts AS (
        SELECT DISTINCT customer_number, unnest([
            'e' || translate(
                trim(customer.email, ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ),
            'p' || regexp_replace(customer.phone, '[^0-9]', '', 'g')
        ]) AS contact
        FROM orders
    ),
    reachable(customer_number, other) AS (
        SELECT DISTINCT customer_number, customer_number FROM orders
        UNION
        SELECT r.customer_number, b.customer_number
        FROM reachable r
        JOIN contacts a ON a.customer_number = r.other AND length(a.contact) > 1
        JOIN contacts b ON b.contact = a.contact
    ),
    households AS (SELECT customer_number, min(other) AS group_id FROM reachable GROUP BY ALL)
"""

QUALIFIED_CUSTOMER_DAYS = f"""
    WITH {_ORDERS_CTE}
    SELECT customer_number, order_day,
           min(arrived_at) FILTER (has_a) AS first_542_at,
           min(arrived_at) FILTER (has_b) AS first_723_at,
           count(*) AS orders,
           bool_or(has_a AND has_b) AS in_one_order
    FROM orders
    GROUP BY customer_number, order_day
    HAVING bool_or(has_a) AND bool_or(has_b)
"""

REVOKED_PROMOTIONS = f"""
    WITH {_ORDERS_CTE},
    judged AS (
        SELECT *, first_value(
            coalesce(status = 'cancelled' OR payment_details.status = 'declined', false)
        ) OVER (
            PARTITION BY customer_number, order_number, if(order_number IS NULL, message_id, 0)
            ORDER BY arrived_at DESC, message_id DESC
        ) AS void
        FROM orders
    )
    SELECT customer_number, order_day,
           NOT bool_or(has_a AND NOT void) AS lost_542,
           NOT bool_or(has_b AND NOT void) AS lost_723
    FROM judged
    GROUP BY customer_number, order_day
    HAVING bool_or(has_a) AND bool_or(has_b) AND (lost_542 OR lost_723)
"""

RETURN_RATES = f"""
    WITH {_ORDERS_CTE},
    visits AS (
        SELECT customer_number, order_day,
               ['neither', 'one', 'both'][1 + bool_or(has_a)::INT + bool_or(has_b)::INT] AS segment
        FROM orders
        WHERE status = 'placed'
        GROUP BY customer_number, order_day
    )
    SELECT order_day, segment, count(*) AS customers,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM visits later
               WHERE later.customer_number = v.customer_number
                 AND later.order_day - v.order_day BETWEEN 1 AND 7
           )) AS returned,
           returned / customers AS return_rate
    FROM visits v
    WHERE order_day + 7 <= (SELECT max(order_day) FROM visits)
    GROUP BY order_day, segment
"""

SHOPPER_DAY_ORDERS = f"""
    WITH {_ORDERS_CTE}
    SELECT message_id, customer_number, left(created_at, 10)::DATE AS shopper_day, created_time
    FROM orders
    WHERE created_time IS NOT NULL
    WINDOW so_far AS (
        PARTITION BY customer_number, left(created_at, 10) ORDER BY created_time, message_id
    )
    QUALIFY bool_or(has_a) OVER so_far AND bool_or(has_b) OVER so_far
"""

ROLLING_24H_ORDERS = f"""
    WITH {_ORDERS_CTE}
    SELECT o.message_id, o.customer_number, o.arrived_at,
           bool_or(e.has_a AND e.order_day = o.order_day)
               AND bool_or(e.has_b AND e.order_day = o.order_day) AS same_day
    FROM orders o
    JOIN orders e
      ON e.customer_number = o.customer_number
     AND (e.arrived_at, e.message_id) <= (o.arrived_at, o.message_id)
     AND e.arrived_at > o.arrived_at - INTERVAL 24 HOURS
    GROUP BY o.message_id, o.customer_number, o.arrived_at
    HAVING bool_or(e.has_a) AND bool_or(e.has_b)
"""

CLOCK_DISAGREEMENTS = f"""
    WITH {_ORDERS_CTE},
    found AS (
        SELECT customer_number, order_day, 'arrival' AS clock
        FROM orders GROUP BY 1, 2 HAVING bool_or(has_a) AND bool_or(has_b)
        UNION ALL
        SELECT customer_number, coalesce(timezone('UTC', created_time)::DATE, order_day), 'created'
        FROM orders GROUP BY 1, 2 HAVING bool_or(has_a) AND bool_or(has_b)
    )
    SELECT customer_number, order_day, min(clock) AS found_by
    FROM found
    GROUP BY customer_number, order_day
    HAVING count(*) = 1
"""

COOLDOWN_DAYS = f"""
    WITH RECURSIVE {_ORDERS_CTE},
    qualified AS (
        SELECT customer_number, order_day,
               row_number() OVER (PARTITION BY customer_number ORDER BY order_day) AS turn
        FROM orders
        GROUP BY customer_number, order_day
        HAVING bool_or(has_a) AND bool_or(has_b)
    ),
    decided AS (
        SELECT *, NULL::DATE AS last_mailed_day, true AS mailed FROM qualified WHERE turn = 1
        UNION ALL
        SELECT q.*, if(d.mailed, d.order_day, d.last_mailed_day) AS mailed_on,
               q.order_day - mailed_on >= 7
        FROM decided d
        JOIN qualified q ON q.customer_number = d.customer_number AND q.turn = d.turn + 1
    )
    SELECT customer_number, order_day, mailed, last_mailed_day FROM decided
"""

RULES_BACKTEST = f"""
    WITH {_ORDERS_CTE},
    usable AS (
        SELECT * REPLACE (coalesce(time_zone, 'UTC') AS time_zone)
        FROM promo_rules
        WHERE sku_a IS NOT NULL AND sku_b IS NOT NULL AND emit_mode IN ('all', 'first')
          AND coalesce(time_zone, 'UTC') IN (SELECT name FROM pg_timezone_names())
    ),
    buyers AS (
        SELECT DISTINCT usable.*, customer_number
        FROM usable JOIN (SELECT customer_number, unnest(skus) AS sku_a FROM orders) USING (sku_a)
    ),
    qualifying AS (
        SELECT rule_id, customer_number, timezone(time_zone, arrived_at)::DATE AS local_day
        FROM orders JOIN buyers USING (customer_number)
        WHERE local_day BETWEEN coalesce(valid_from, local_day) AND coalesce(valid_to, local_day)
        WINDOW so_far AS (
            PARTITION BY rule_id, customer_number, local_day ORDER BY arrived_at, message_id
        )
        QUALIFY bool_or(list_contains(skus, sku_a)) OVER so_far
            AND bool_or(list_contains(skus, sku_b)) OVER so_far
    )
    SELECT rule_id,
           count(DISTINCT customer_number) AS customers,
           count(DISTINCT local_day || customer_number) AS customer_days,
           if(emit_mode = 'all', count(local_day), customer_days) AS emitted_orders
    FROM usable LEFT JOIN qualifying USING (rule_id)
    GROUP BY rule_id, emit_mode
"""

SAME_DAY_EVENTS = """
    SELECT event_id, user_id, ts::DATE AS event_day, event_type
    FROM (SELECT DISTINCT event_id, user_id, ts, event_type FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id, ts::DATE ORDER BY ts, event_id)
    QUALIFY bool_or(event_type = 'view') OVER so_far
        AND bool_or(event_type = 'purchase') OVER so_far
"""

SKU_PAIRS = f"""
    WITH {_BASKET_ITEMS_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY sku) AS sku_baskets FROM items)
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
           count(*) FILTER (NOT list_has_any(a.message_ids, b.message_ids)) AS split_baskets,
           count(DISTINCT a.customer_number) AS customers,
           count(*) * (SELECT n FROM total) / min(a.sku_baskets * b.sku_baskets) AS lift
    FROM counted a JOIN counted b ON a.basket = b.basket AND a.sku < b.sku
    GROUP BY a.sku, b.sku
    HAVING count(*) >= 3
"""

FREQUENT_BUNDLES = f"""
    WITH RECURSIVE {_BASKET_ITEMS_CTE},
    holdings AS (
        SELECT basket, [sku] AS skus FROM items
        UNION ALL
        SELECT h.basket, list_append(h.skus, i.sku)
        FROM holdings h JOIN items i ON i.basket = h.basket AND i.sku > h.skus[-1]
        WHERE len(h.skus) < 4
        QUALIFY count(*) OVER (PARTITION BY h.skus, i.sku)
            >= (SELECT greatest(3, n / 500) FROM total)
    )
    SELECT skus, len(skus)::INT AS size, count(*) AS baskets,
           count(*) / (SELECT n FROM total) AS support
    FROM holdings
    WHERE len(skus) > 1
    GROUP BY skus
"""

HOUSEHOLDS = f"""
    WITH RECURSIVE {_HOUSEHOLDS_CTE}
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM households
"""

HOUSEHOLD_DAYS = f"""
    WITH RECURSIVE {_HOUSEHOLDS_CTE},
    visits AS (
        SELECT customer_number, order_day, bool_or(has_a) AS seen_a, bool_or(has_b) AS seen_b
        FROM orders
        WHERE has_a OR has_b
        GROUP BY customer_number, order_day
    )
    SELECT group_id, order_day, count(*) AS accounts, NOT bool_or(seen_a AND seen_b) AS missed
    FROM visits JOIN households USING (customer_number)
    GROUP BY group_id, order_day
    HAVING bool_or(seen_a) AND bool_or(seen_b)
"""

OFFSET_AUDIT = """
    WITH offsets AS (
        SELECT partition_id, log_offset, count(*) AS copies,
               log_offset - 1 - lag(log_offset) OVER (
                   PARTITION BY partition_id ORDER BY log_offset
               ) AS gap
        FROM order_topic
        GROUP BY partition_id, log_offset
    )
    SELECT partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) AS records, sum(copies - 1)::BIGINT AS repeated_rows,
           last_offset - first_offset + 1 - records AS missing_offsets,
           count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0) AS longest_gap
    FROM offsets
    GROUP BY partition_id
"""

CONSUMER_LAG = """
    WITH latest AS (
        SELECT DISTINCT ON (consumer_group, partition_id) *
        FROM offset_commits
        ORDER BY committed_at DESC, next_offset DESC
    )
    SELECT c.consumer_group, c.partition_id, c.next_offset, c.committed_at,
           count(DISTINCT t.log_offset) AS records_behind, min(t.arrived_at) AS oldest_waiting_at
    FROM latest c
    LEFT JOIN order_topic t ON t.partition_id = c.partition_id AND t.log_offset >= c.next_offset
    GROUP BY ALL
"""
