"""Named jobs: functions of (spark, folder) over the sell-out tables, with equivalent DuckDB SQL."""
