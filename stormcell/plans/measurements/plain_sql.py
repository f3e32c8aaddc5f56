"""What the jobs that parse no XML return, stated in plain DuckDB SQL. Tests compare the two."""

GROUP_LOOKUP_SQL = """
SELECT try_cast(f[1] AS INT) AS meas_info_id, arg_max(f[2], line_no) AS table_name, max(line_no) AS line_no,
       count(*) AS n_definitions
FROM (SELECT line_no, string_split(line_text, ',') AS f FROM pm_group_lines)
WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INT) IS NOT NULL AND f[2] != ''
GROUP BY 1
"""

ALLOW_LIST_SQL = """
SELECT split_part(f[1], '|', 1) AS table_name, substr(f[1], instr(f[1], '|') + 1) AS counter, count(*) AS n_lines
FROM (SELECT string_split(line_text, ',') AS f FROM pm_counter_lines)
WHERE contains(f[1], '|') AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INT) IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_FILES_SQL = """
SELECT file_path, first(file_path) OVER copies AS original_path,
       (epoch_us(arrived_at) - first(epoch_us(arrived_at)) OVER copies) // 1000000 AS seconds_later,
       strlen(xml_text) AS n_bytes
FROM pm_files WHERE xml_text != ''
WINDOW copies AS (PARTITION BY xml_text ORDER BY arrived_at, file_path)
QUALIFY row_number() OVER copies > 1
"""
