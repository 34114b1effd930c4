"""Text cleaning in DuckDB SQL. Queries that require HTML parsing have no SQL equivalent."""

_SPACE = r"[\t-\r\x1C-\x1F\x{85}\p{Z}]"

_PARAGRAPHS = (
    "coalesce(list_filter(flatten(body), lambda paragraph: paragraph IS NOT NULL), [])"
)

CLEANED_ARTICLES = f"""(
    SELECT * EXCLUDE (body), len({_PARAGRAPHS})::INT AS n_paragraphs,
           trim(regexp_replace(
               regexp_replace(coalesce(array_to_string({_PARAGRAPHS}, ' '), ''), '<[^>]+>', '', 'g'),
               '{_SPACE}+', ' ', 'g'), ' ') AS content
    FROM (SELECT DISTINCT * FROM articles)
)"""

CLEAN_ARTICLE_TEXT = (
    f"SELECT article_id, title, n_paragraphs, content FROM {CLEANED_ARTICLES}"
)

CLEAN_PAGE_MARKUP = f"""
SELECT page_id, length(text)::INT AS stripped_chars, trim(regexp_replace(text, '{_SPACE}+', ' ', 'g'), ' ') AS content
FROM (SELECT page_id, regexp_replace(html, '<[^>]+>', '', 'g') AS text FROM pages)
"""
