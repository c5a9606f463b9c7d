WITH account AS (
    SELECT customer_id,
           nfc_normalize(replace(lower(replace(
               trim(coalesce(COLUMNS('first_name|last_name|city|country'), ''), ' '),
               'İ', 'i' || chr(775))), 'ς', 'σ'))  AS '\0'
    FROM store_customer
), pair AS (
    -- DuckDB measures in bytes, so each character of a pair is first given a byte of its own.
    SELECT a.customer_id, b.customer_id AS other_id, a.city = b.city AS same_city,
           [a.first_name, b.first_name, a.last_name, b.last_name] AS texts,
           [array_to_string([chr(instr(array_to_string(texts, ''), letter)::INTEGER)
                             FOR letter IN string_split(text, '') IF letter != ''], '')
            FOR text IN texts] AS coded
    FROM account AS a
    JOIN account AS b ON a.country = b.country AND a.customer_id != b.customer_id
    WHERE abs(length(a.first_name) - length(b.first_name))
              + abs(length(a.last_name) - length(b.last_name)) <= 2
), match AS (
    SELECT *, levenshtein(coalesce(coded[1], ''), coalesce(coded[2], ''))
                  + levenshtein(coalesce(coded[3], ''), coalesce(coded[4], '')) AS distance
    FROM pair
    WHERE distance <= 2
)
SELECT customer_id,
       count(*) FILTER (distance = 0) OVER own AS n_same,
       count(*) FILTER (distance = 1) OVER own AS n_one_edit,
       count(*) FILTER (distance = 2) OVER own AS n_two_edits,
       other_id AS nearest_id, distance::INTEGER AS distance, same_city
FROM match
WINDOW own AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (own ORDER BY distance, NOT same_city, other_id) = 1
