"""Jobs over a folder of landed tables: each takes the session and the folder
and returns a DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL."""
