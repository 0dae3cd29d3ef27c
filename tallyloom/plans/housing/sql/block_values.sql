-- One row per block and numeric column, with the finite value v and the block's finite house value y, or nulls.
SELECT row_id, column_name, if(isfinite(stored), stored, NULL) AS v, if(isfinite(target), target, NULL) AS y
FROM (SELECT * EXCLUDE (ocean_proximity), median_house_value AS target FROM housing_blocks)
UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (row_id, target))))
