"""Lead-form jobs: field checks, completeness, repeats, intake and contact sync."""
