SELECT * FROM (VALUES ('datasets', 0::BIGINT), ('games', 0::BIGINT)) t(table_name, row_count)
