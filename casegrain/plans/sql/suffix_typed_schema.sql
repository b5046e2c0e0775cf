-- Suffix-rule target types of every satellite column, from the stored column types.
WITH c AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'integer' ELSE lower(data_type) END AS raw_type
  FROM information_schema.columns
  WHERE table_name IN ('static_0', 'static_cb_0', 'person_1', 'applprev_1', 'other_1', 'deposit_1', 'debitcard_1',
                       'credit_bureau_a_1', 'credit_bureau_b_1', 'credit_bureau_b_2', 'tax_registry_a_1')
)
SELECT table_name, column_name, raw_type,
       CASE WHEN column_name = 'case_id' THEN raw_type
            WHEN right(column_name, 1) = 'D' THEN 'date'
            WHEN right(column_name, 1) IN ('M', 'T') THEN 'string'
            WHEN right(column_name, 1) IN ('P', 'A') THEN 'double'
            WHEN right(column_name, 1) = 'L' THEN
                 CASE WHEN raw_type = 'boolean' THEN 'boolean' WHEN raw_type = 'string' THEN 'string'
                      WHEN raw_type IN ('long', 'integer', 'double') THEN 'double' ELSE raw_type END
            ELSE raw_type END AS typed_type
FROM c
