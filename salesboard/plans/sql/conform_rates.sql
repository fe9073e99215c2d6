-- The commission lookup with folded insurer and product keys.
SELECT provider, product, bonus_rate, conversion_rate,
       replace(strip_accents(lower(provider)), 'đ', 'd') AS provider_key,
       replace(strip_accents(lower(product)), 'đ', 'd') AS product_key
FROM rates
