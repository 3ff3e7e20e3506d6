WITH
@clean_business
u AS (
  SELECT 'BusinessAcceptsCreditCards' AS attribute, BusinessAcceptsCreditCards AS value FROM clean_business
  UNION ALL SELECT 'WiFi', WiFi FROM clean_business
  UNION ALL SELECT 'BusinessParking', BusinessParking FROM clean_business
  UNION ALL SELECT 'RestaurantsPriceRange2', RestaurantsPriceRange2 FROM clean_business
  UNION ALL SELECT 'NoiseLevel', NoiseLevel FROM clean_business
  UNION ALL SELECT 'OutdoorSeating', OutdoorSeating FROM clean_business
  UNION ALL SELECT 'Alcohol', Alcohol FROM clean_business
  UNION ALL SELECT 'GoodForKids', GoodForKids FROM clean_business
)
SELECT attribute, value, count(*) AS businesses FROM u GROUP BY ALL
