-- Parquet statistics leave NaN out, and DuckDB may answer BETWEEN from them alone.
user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
AND rating BETWEEN 0.5 AND 5 AND ts BETWEEN 0 AND 4102444799
