WITH s AS (
    SELECT node_id, list_distinct(list_filter(col_name_list, lambda x: x IS NOT NULL)) AS cols
    FROM snapshot WHERE node_id IS NOT NULL
),
big AS (SELECT * FROM s WHERE len(cols) >= 5),
p AS (
    SELECT a.node_id AS node_a, b.node_id AS node_b,
           len(list_intersect(a.cols, b.cols)) AS shared,
           len(a.cols) + len(b.cols) - len(list_intersect(a.cols, b.cols)) AS u
    FROM big a JOIN big b ON a.node_id < b.node_id
)
SELECT node_a, node_b, CAST(shared AS BIGINT) AS shared, shared / u AS jaccard FROM p WHERE shared * 10 >= u * 9
