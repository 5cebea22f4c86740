"""Questions in SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadloom.sources.files import run_sql

STORED_TABLES = ("stored_contacts", "stored_posts", "stored_companies")

# Which posts and reaction types brought in contacts, with a subtotal per post and a total.
CONTACTS_BY_POST_SQL = """
SELECT CASE WHEN grouping(reactionType) = 0 THEN 'reaction' WHEN grouping(postName) = 0 THEN 'post' ELSE 'all' END AS level,
       postName, reactionType, count(DISTINCT profileLink) AS contacts,
       count(DISTINCT CASE WHEN degree = '1st' THEN profileLink END) AS first_degree
FROM (SELECT c.*, p.postName FROM stored_contacts c LEFT JOIN stored_posts p ON c.postId = p.postId) AS leads
GROUP BY GROUPING SETS ((postName, reactionType), (postName), ())
"""


def stored_contacts_report(spark: SparkSession, data_dir: str, question: str = CONTACTS_BY_POST_SQL) -> DataFrame:
    """The answer to any Spark SQL ``question`` over the stored tables, by default :data:`CONTACTS_BY_POST_SQL`."""
    return run_sql(spark, data_dir, question, STORED_TABLES)
