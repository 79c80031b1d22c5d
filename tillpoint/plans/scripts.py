"""SQL scripts users run over the imported tables.

Scripts are Spark SQL.  A script is either a list of statements or one
`BEGIN ... END` block; the result of its last statement is returned.
"""

from __future__ import annotations


def segment_revenue_script(database: str) -> str:
    """Current approved revenue and buyers per wealth segment, as a scripting block.

    The block declares the status it counts in a variable, builds the current
    purchase rows in a temporary view, and ends with the report query.
    """
    db = f"`{database}`"
    return f"""
BEGIN
  DECLARE counted_status STRING DEFAULT 'approved';
  CREATE OR REPLACE TEMPORARY VIEW {database}_current AS
    SELECT * FROM (
      SELECT p.*, row_number() OVER (PARTITION BY purchase_id ORDER BY recorded_at DESC) AS version_rank
      FROM {db}.purchases p
    ) WHERE version_rank = 1;
  SELECT m.wealth_segment,
         count(*) AS n_purchases,
         count(DISTINCT c.member_id) AS n_buyers,
         CAST(sum(CAST(round(c.list_price * 100) AS BIGINT)) AS BIGINT) AS revenue_cents,
         'counted: ' || counted_status || '; current versions only' AS note
  FROM {database}_current c JOIN {db}.members m ON c.member_id = m.member_id
  WHERE lower(trim(c.status)) = counted_status
  GROUP BY m.wealth_segment;
END
"""
