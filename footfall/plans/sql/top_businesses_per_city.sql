WITH
@staged_checkin
@staged_business
tot AS (SELECT business_id, sum(checkins) AS checkins FROM daily GROUP BY 1),
pl AS (SELECT DISTINCT city, state, business_id FROM staged_business WHERE business_id IS NOT NULL),
r AS (SELECT pl.city, pl.state, pl.business_id, CAST(tot.checkins AS BIGINT) AS checkins,
             row_number() OVER (PARTITION BY pl.city, pl.state ORDER BY tot.checkins DESC, pl.business_id) AS rank
      FROM pl JOIN tot USING (business_id))
SELECT city, state, CAST(rank AS INTEGER) AS rank, business_id, checkins FROM r WHERE rank <= 3
