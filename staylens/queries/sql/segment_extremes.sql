SELECT first(segment ORDER BY conversion_from_signup, segment) AS weakest_segment,
       min(conversion_from_signup) AS weakest_conversion,
       first(segment ORDER BY conversion_from_signup DESC, segment) AS strongest_segment,
       max(conversion_from_signup) AS strongest_conversion
FROM ($activation_funnel)
WHERE stage_order = 3 AND segment <> 'All Users'
