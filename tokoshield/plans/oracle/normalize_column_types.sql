
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT',
                               'UTINYINT', 'USMALLINT', 'UINTEGER', 'UBIGINT') THEN 'INTEGER'
            WHEN data_type IN ('FLOAT', 'REAL', 'DOUBLE') THEN 'FLOAT'
            WHEN data_type LIKE 'DECIMAL(%' THEN 'NUMERIC' || substr(data_type, 8)
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'TIMESTAMP'
            WHEN data_type = 'BOOLEAN' THEN 'BOOLEAN'
            ELSE 'STRING' END AS bronze_type
FROM information_schema.columns
WHERE table_name IN ('shop_users', 'shop_products', 'shop_orders')
