"""Named jobs over a folder of tables, and the DuckDB SQL that states the exact results of many of them."""
