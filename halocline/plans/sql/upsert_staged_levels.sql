FROM merged_levels
