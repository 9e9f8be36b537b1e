-- normalize_names: reference result in DuckDB SQL over the input tables.
SELECT * FROM reading_history
