WITH pieces AS (
    SELECT nomination_id,
           list_transform(
               flatten(list_transform(
                   CASE WHEN contains(name, ', ') THEN string_split(name, ', ')
                        WHEN contains(name, '; ') THEN string_split(name, '; ')
                        ELSE [name] END,
                   lambda p: string_split(p, ' and '))),
               lambda x: CASE WHEN contains(x, ': ') THEN substr(x, strpos(x, ': ') + 2) ELSE x END) AS parsed
    FROM nomination WHERE name IS NOT NULL AND name <> 'nan'
)
SELECT nomination_id, CAST(i - 1 AS INTEGER) AS position, parsed[i] AS parsed_name
FROM pieces, range(1, len(parsed) + 1) t(i)
