WITH r AS (
    SELECT sheet_row,
           list_transform(string_split(nominees, ','), lambda x: trim(x, ' ')) AS names,
           list_transform(string_split(nominee_ids, ','), lambda x: trim(x, ' ')) AS ids
    FROM award_sheet WHERE nominees IS NOT NULL OR nominee_ids IS NOT NULL
),
p AS (
    SELECT sheet_row, i - 1 AS position,
           CASE WHEN names IS NULL THEN NULL ELSE names[i] END AS name,
           CASE WHEN ids IS NULL OR i > len(ids) THEN NULL ELSE ids[i] END AS rid
    FROM r, range(1, coalesce(len(names), len(ids)) + 1) t(i)
)
SELECT sheet_row, CAST(position AS INTEGER) AS position, name,
       CASE WHEN rid IN ('?', '') THEN NULL ELSE rid END AS raw_id
FROM p
