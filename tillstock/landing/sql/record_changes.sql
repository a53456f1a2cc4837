-- Compares the `records` of each of the `files` with those of the one before.
WITH successive AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous FROM files
    QUALIFY previous IS NOT NULL
), later AS (
    SELECT s.file_name, r.* EXCLUDE (file_name) FROM successive s JOIN records r USING (file_name)
), earlier AS (
    SELECT s.file_name, r.* EXCLUDE (file_name)
    FROM successive s JOIN records r ON r.file_name = s.previous
)
SELECT *, 'kept' AS change FROM (FROM later INTERSECT ALL FROM earlier)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
