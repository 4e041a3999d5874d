"""Reference implementations of the corpus queries in plain DuckDB SQL, over views named after the tables.

These use exact all-pairs comparisons instead of sketches, so they are only suitable for small tables.
The tests validate the Spark queries against them.
"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

# Connected components: label each linked `id` with the smallest reachable id. `links` must list both directions.
_COMPONENTS_CTE = """
reached as (
    select id, id as other from links
    union
    select reached.id, links.other from reached join links on reached.other = links.id),
components as (select id, min(other) as component from reached group by id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
with recursive worded as materialized (select row_number() over () as row_no, doc_id, {_LOWERCASE_WORDS_SQL} as words
    from documents),
placed as (select row_no, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n from worded),
shingles as (
    select distinct row_no, concat_ws(' ', word, lead(word) over (partition by row_no order by place)) as shingle
    from placed qualify place < n or n = 1),
sizes as (select row_no, doc_id, count(shingle) as size from worded left join shingles using (row_no) group by all),
pairs as (
    select a.row_no as one, b.row_no as other, count(*) as shared
    from shingles a join shingles b using (shingle) group by all),
links as materialized (
    select a.doc_id as id, b.doc_id as other
    from pairs join sizes a on a.row_no = pairs.one join sizes b on b.row_no = pairs.other
    where 100 * shared >= 80 * (a.size + b.size - shared)),
{_COMPONENTS_CTE}
select doc_id, size as n_shingles, coalesce(component, doc_id) as component_id,
    component_id is not distinct from doc_id as kept
from sizes left join components on id = doc_id
"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
with recursive numbered as materialized (
    select row_number() over () as row_no, vec_id, embedding::double[] as vector from embeddings),
usable as materialized (
    select * from numbered
    where vec_id is not null and len([x for x in vector if isfinite(x)]) = len(vector)
        and len([x for x in vector if x != 0]) > 0),
links as materialized (
    select a.row_no, a.vec_id as id, b.vec_id as other
    from usable a join usable b on a.row_no != b.row_no
    where case when len(a.vector) = len(b.vector) then list_cosine_similarity(a.vector, b.vector) >= 0.95 end),
{_COMPONENTS_CTE}
select vec_id, (select count(*) from links where links.row_no = numbered.row_no) as n_links,
    coalesce(component, vec_id) as component_id, component_id is not distinct from vec_id as kept
from numbered left join components on id = vec_id
"""

BENCHMARK_LEAKS_SQL = r"""
with items as (select distinct item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') as words from benchmark),
starts as (select *, unnest(generate_series(1, greatest(len(words) - 4, 1))) as start from items where len(words) > 0),
shingles as (
    select distinct item_id, hash(words) as item, ' ' || array_to_string(words[start : start + 4], ' ') || ' ' as phrase
    from starts),
texts as materialized (
    select distinct doc_id, hash(text) as text_hash,
        ' ' || array_to_string(regexp_extract_all(lower(text), '[\pL\pM\pN]+'), ' ') || ' ' as spaced
    from documents)
select doc_id, item_id, count(*) as item_shingles, count(*) filter (contains(spaced, phrase)) as shared_shingles,
    shared_shingles / item_shingles as containment
from texts, shingles
group by doc_id, text_hash, item_id, item
having 100 * shared_shingles >= 80 * item_shingles
"""

# The columns of `class_model_scores` that do not depend on the word classes. A space is the end-of-text token.
UNIGRAM_SCORES_SQL = f"""
with worded as materialized (
    select row_number() over () as row_no, doc_id, coalesce(crc32(doc_id::varchar) % 7 = 2, false) as held_out,
        list_append({_LOWERCASE_WORDS_SQL}, ' ') as words
    from documents),
tokens as (select row_no, doc_id, held_out, unnest(words) as token from worded),
counts as (select token, count(*) as seen from tokens where not held_out group by token),
totals as (select coalesce(sum(seen), 0)::bigint as train_tokens, count(*) as vocabulary from counts)
select doc_id, held_out, count(*) as n_tokens, count(seen) as n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) as base_score
from tokens left join counts using (token), totals
group by row_no, doc_id, held_out, train_tokens
"""

# The columns of `archived_pages` that do not depend on how record ids are assigned.
PAGE_RECORDS_SQL = """
with payloads as (select distinct page_id, url, coalesce(html, '') as payload from pages),
judged as (
    select *, max(page_id) over (partition by payload) as response,
        strlen(payload) >= 1000 and page_id is distinct from response as revisits
    from payloads)
select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
    if(revisits, 'revisit', 'response') as record_type, if(revisits, response, null) as refers_to
from judged
"""
