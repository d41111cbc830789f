CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN CASE WHEN kind = 'key' THEN 'missing_key' END
     WHEN kind = 'date' AND NOT (regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
         AND raw_value >= '0001' AND try_cast(raw_value AS DATE) IS NOT NULL) THEN 'bad_date'
     WHEN kind = 'quantity' AND NOT regexp_full_match(raw_value, '-?\d{1,10}(\.\d{1,3})?')
         THEN 'bad_number'
     WHEN kind = 'price' AND NOT regexp_full_match(raw_value, '-?\d{1,9}(\.\d{1,2})?')
         THEN 'bad_number' END
