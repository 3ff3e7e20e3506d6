SELECT raw_city,
       CASE WHEN raw_city IS NULL THEN NULL ELSE trim(array_to_string(list_transform(
         list_filter(string_split_regex(upper(left(c0, 1)) || lower(substr(c0, 2)), '\s+'), lambda t: t <> ''),
         lambda t: CASE WHEN t IN ('afb','ap','balance','beach','boro','cbd','city','county','fl','heights','hts','in',
                              'industrial','mall','manor','neighbors','pa','park','place','township','twp','village')
                   THEN '' ELSE t END), ' ')) END AS city
FROM (SELECT raw_city, regexp_replace(raw_city, '[-!@#$%^&*+?_=,./0-9:(){}'']', '', 'g') AS c0
      FROM (SELECT DISTINCT city AS raw_city FROM business) d) x
