"""KPIs and reports. `fact` parameters take the fact table or a subset with the required columns."""
