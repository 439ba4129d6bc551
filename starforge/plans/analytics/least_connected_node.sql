-- Labels each node of the enclosing statement's two-way "links" with the least node it reaches.
WITH RECURSIVE labelled (node, label) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.label)
    FROM labelled AS changed
    JOIN links ON a = changed.node
    JOIN recurring.labelled AS neighbour ON neighbour.node = b
    WHERE changed.label < neighbour.label
    GROUP BY b
)
FROM labelled
