clean_business AS (
  SELECT b.*, CASE WHEN attributes IS NULL OR attributes.BusinessAcceptsCreditCards IS NULL OR attributes.BusinessAcceptsCreditCards = 'None' THEN 'NA' ELSE attributes.BusinessAcceptsCreditCards END AS BusinessAcceptsCreditCards,
         CASE WHEN attributes.WiFi IS NULL OR attributes.WiFi = 'None' THEN 'NA' ELSE attributes.WiFi END AS WiFi,
         CASE WHEN attributes.BusinessParking IS NULL OR attributes.BusinessParking = 'None' THEN 'NA' ELSE attributes.BusinessParking END AS BusinessParking,
         CASE WHEN attributes.RestaurantsPriceRange2 IS NULL OR attributes.RestaurantsPriceRange2 = 'None' THEN 'NA' ELSE attributes.RestaurantsPriceRange2 END AS RestaurantsPriceRange2,
         CASE WHEN attributes.NoiseLevel IS NULL OR attributes.NoiseLevel = 'None' THEN 'NA' ELSE attributes.NoiseLevel END AS NoiseLevel,
         CASE WHEN attributes.OutdoorSeating IS NULL OR attributes.OutdoorSeating = 'None' THEN 'NA' ELSE attributes.OutdoorSeating END AS OutdoorSeating,
         CASE WHEN attributes.Alcohol IS NULL OR attributes.Alcohol = 'None' THEN 'NA' ELSE attributes.Alcohol END AS Alcohol,
         CASE WHEN attributes.GoodForKids IS NULL OR attributes.GoodForKids = 'None' THEN 'NA' ELSE attributes.GoodForKids END AS GoodForKids,
         CASE WHEN hours.Monday IS NULL OR hours.Monday = 'None' THEN 'NA' ELSE hours.Monday END AS Monday,
         CASE WHEN hours.Tuesday IS NULL OR hours.Tuesday = 'None' THEN 'NA' ELSE hours.Tuesday END AS Tuesday,
         CASE WHEN hours.Wednesday IS NULL OR hours.Wednesday = 'None' THEN 'NA' ELSE hours.Wednesday END AS Wednesday,
         CASE WHEN hours.Thursday IS NULL OR hours.Thursday = 'None' THEN 'NA' ELSE hours.Thursday END AS Thursday,
         CASE WHEN hours.Friday IS NULL OR hours.Friday = 'None' THEN 'NA' ELSE hours.Friday END AS Friday,
         CASE WHEN hours.Saturday IS NULL OR hours.Saturday = 'None' THEN 'NA' ELSE hours.Saturday END AS Saturday,
         CASE WHEN hours.Sunday IS NULL OR hours.Sunday = 'None' THEN 'NA' ELSE hours.Sunday END AS Sunday
  FROM (SELECT lower(business_id) AS business_id, attributes, hours FROM (SELECT DISTINCT * FROM business) d) b
)
