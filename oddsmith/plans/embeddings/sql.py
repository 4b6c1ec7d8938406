"""Reference SQL for the embedding jobs."""

from oddsmith.plans import sql

IS_COMPLETE_SQL = (
    "len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64"
)

EMBEDDING_AVERAGE_POOL_SQL = f"""
SELECT vec_id, CASE WHEN {IS_COMPLETE_SQL}
    THEN [{sql.format_each("list_avg(embedding[{}:64:4]::DOUBLE[])", (1, 2, 3, 4))}] END AS pooled
FROM embeddings"""
