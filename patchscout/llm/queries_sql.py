"""DuckDB reference SQL for jobs in :mod:`patchscout.llm.queries`. It compares all pairs, so keep tables small."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM worded UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size"""
