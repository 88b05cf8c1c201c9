SELECT standard_warehouse_id AS warehouse_id, warehouse_name, region_site_type
FROM warehouse_mapping
