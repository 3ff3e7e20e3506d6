staged_business AS (
  SELECT lower(business_id) AS business_id, name, address,
         CASE WHEN city IS NULL THEN NULL ELSE trim(array_to_string(list_transform(
           list_filter(string_split_regex(upper(left(c0, 1)) || lower(substr(c0, 2)), '\s+'), lambda t: t <> ''),
           lambda t: CASE WHEN t IN ('afb','ap','balance','beach','boro','cbd','city','county','fl','heights','hts','in',
                                'industrial','mall','manor','neighbors','pa','park','place','township','twp','village')
                     THEN '' ELSE t END), ' ')) END AS city,
         CASE WHEN state = 'XMS' THEN 'XX' ELSE state END AS state, postal_code,
         round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(24, 10)), 2)::DOUBLE AS latitude,
         round(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(24, 10)), 2)::DOUBLE AS longitude,
         stars, review_count, is_open, coalesce(categories, 'unknownCategory') AS categories
  FROM (SELECT *, regexp_replace(city, '[-!@#$%^&*+?_=,./0-9:(){}'']', '', 'g') AS c0
        FROM (SELECT DISTINCT * FROM business) d) b
)
