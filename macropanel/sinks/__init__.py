"""Writers for result tables, report lines, chart series and incrementally loaded stores."""
