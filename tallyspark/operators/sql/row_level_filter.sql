-- Profile rows visible to the EMEA viewer by exact country.
SELECT * FROM monthly_profiles WHERE country IN ('GB', 'DE', 'FR')
