"""Reference SQL (DuckDB dialect) for the landing-file jobs that SQL can state."""

_NAME = "regexp_extract(path, '[^/]*$')"


def table_of(name: str) -> str:
    """SQL for a landing file's table: its name minus the first matching
    suffix of '_dataset.csv', '_dataset.zip', '.csv', '.zip'."""
    return (
        f"CASE WHEN suffix({name}, '_dataset.csv') OR suffix({name}, '_dataset.zip') "
        f"THEN left({name}, length({name}) - 12) "
        f"WHEN suffix({name}, '.csv') OR suffix({name}, '.zip') THEN left({name}, length({name}) - 4) "
        f"ELSE {name} END"
    )


LANDING_MANIFEST_SQL = f"""WITH f AS (SELECT path, {_NAME} AS file_name FROM landing_files)
SELECT path, file_name, {table_of('file_name')} AS table_name
FROM f WHERE suffix(file_name, '.csv') OR suffix(file_name, '.zip')"""

FILE_FINGERPRINT_SQL = """SELECT path, sha256(content) AS file_hash, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM landing_files"""

UNSEEN_FILES_SQL = f"""WITH m AS ({LANDING_MANIFEST_SQL}),
h AS (SELECT m.path, m.table_name, sha256(l.content) AS file_hash FROM m JOIN landing_files l ON l.path = m.path),
fresh AS (SELECT * FROM h WHERE file_hash NOT IN (SELECT file_hash FROM processed_files))
SELECT path, table_name, file_hash FROM fresh f
WHERE path = (SELECT min(g.path) FROM fresh g WHERE g.file_hash = f.file_hash)"""
