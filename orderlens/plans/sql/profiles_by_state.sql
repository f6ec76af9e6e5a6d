-- Profiles, living profiles and mean plausible age per address state.
SELECT address.state AS state, COUNT(*) AS profiles, COUNT(*) FILTER (WHERE isAlive) AS alive,
       AVG(CASE WHEN age BETWEEN 0 AND 120 THEN age END) AS mean_age
FROM profiles GROUP BY 1
