"""DuckDB equivalents of the corpus queries, limited to the columns expressible in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

EXACT_DUPLICATES_SQL = r"""
with stripped as (
    select doc_id, length(coalesce(text, '')) as chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') as content
    from documents)
select doc_id, first_value(doc_id) over best as keep_id,
    count(*) over (partition by content) as group_size,
    row_number() over best = 1 as kept, sha256(content) as text_sha256
from stripped
window best as (partition by content order by chars desc, doc_id nulls last)
"""

NEAR_DUPLICATES_SQL = f"""
with recursive split as (select doc_id, {_WORDS_SQL} as words from documents),
shingles as materialized (
    select distinct doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) as shingle
    from split where len(words) > 0),
sizes as (select doc_id, count(*) as n from shingles group by doc_id),
overlap as (
    select a.doc_id as one, b.doc_id as other, count(*) as n_common
    from shingles a join shingles b using (shingle) group by all),
links as materialized (
    select one, other from overlap join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_common >= 75 * (a.n + b.n - n_common)),
reach as (
    select doc_id, doc_id as reached from documents
    union select doc_id, other from reach join links on reached = one)
select doc_id, coalesce(any_value(n), 0) as n_shingles, min(reached) as component_id
from reach left join sizes using (doc_id) group by doc_id
"""

UNIGRAM_SCORES_SQL = f"""
with tokens as (select doc_id, unnest(list_append({_WORDS_SQL}, '')) as token from documents),
counts as (select token, count(*) as c from tokens group by token),
totals as (select sum(c)::bigint as n, count(*) as v from counts)
select doc_id, count(*) as n_tokens, count(c) as n_known, any_value(n) as train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) as log10_probability
from tokens left join counts using (token), totals group by doc_id
"""
