"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from cardloom.llm.queries import URL_RULES
from cardloom.llm.words import WORD_PATTERN

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

URL_VERDICTS_SQL = f"""
with rules(verdict, suffix, prefix) as ({URL_RULES}), parsed as (
    select page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, host, path, suffix || prefix as rule, coalesce(verdict, 'allow') as verdict
from parsed left join rules on ends_with('.' || host, '.' || suffix) and starts_with(path, prefix)
qualify row_number() over (partition by page_id order by length(rule) desc) = 1"""

SIMILAR_DOCUMENTS_SQL = f"""
with recursive split as (
    select doc_id, regexp_extract_all(translate(text, {_TO_LOWER}), '{WORD_PATTERN}') as words
    from documents
), shingles as (
    select distinct doc_id, unnest([
        array_to_string(words[n : n + 3], ' ')
        for n in generate_series(1, greatest(len(words) - 3, 1))
    ]) as shingle
    from split where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id)
    group by doc_id
), shared as (
    select a.doc_id, b.doc_id as other, count(*) as common
    from shingles a join shingles b using (shingle) group by all
), links as (
    select shared.doc_id, other
    from shared join sizes a using (doc_id) join sizes b on b.doc_id = other
    where 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach as (
    select doc_id, doc_id as reached from documents
    union
    select reach.doc_id, other from reach join links on links.doc_id = reached
)
select doc_id, n_shingles, min(reached) as component_id from sizes join reach using (doc_id)
group by all"""
