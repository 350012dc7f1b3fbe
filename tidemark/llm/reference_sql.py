"""DuckDB SQL that restates what corpus jobs return, over the same tables."""

from __future__ import annotations

#: Differences between the sources of a language and their most typical words.
SOURCE_DIFFERENCES = r"""
with docs as (
    select row_number() over () as id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as words
    from documents
),
words as (select id, lang, source, unnest(words) as term from docs),
kept as (select lang, term from words group by lang, term having count(distinct id) >= 30),
sizes as (select d.lang, count(k.term) as v from (select distinct lang from docs) d left join kept k using (lang) group by d.lang),
counts as (select lang, source, term, count(*) as n from words join kept using (lang, term) group by all),
sources as (select distinct lang, source from docs),
dense as (
    select s.lang, s.source, k.term, coalesce(c.n, 0) as n
    from sources s join kept k using (lang) left join counts c on c.lang = s.lang and c.source = s.source and c.term = k.term
),
shares as (
    select lang, source, term, n,
        (1 + (1000000000::hugeint * (n + 5)) // (sum(n) over (partition by lang, source) + 5 * v))::bigint as p
    from dense join sizes using (lang)
),
overall as (
    select lang, term, (1 + (1000000000::hugeint * (n + 5)) // (sum(n) over (partition by lang) + 5 * v))::bigint as q
    from (select lang, term, sum(n) as n from dense group by all) join sizes using (lang)
),
apart as (
    select a.lang, a.source, b.source as item, sum(abs(a.p - b.p))::bigint as value
    from shares a join shares b on a.lang = b.lang and a.term = b.term and a.source <> b.source group by all
),
pairs as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(value, 0) as value
    from sources a join sources b on a.lang = b.lang and a.source <> b.source
    left join apart x on x.lang = a.lang and x.source = a.source and x.item = b.source
),
terms as (
    select lang, source, 'term' as part, term as item, p - q as value
    from shares join overall using (lang, term) where n > 0 and p > q
),
ranked as (
    select *, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
    from (select * from pairs union all select * from terms)
)
select * from ranked where part = 'pair' or rank <= 50
"""
