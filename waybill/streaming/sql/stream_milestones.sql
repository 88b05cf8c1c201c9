SELECT * FROM shipment_milestones
