SELECT *,
       if(invoice_count > 0, 'matched',
          if(coalesce(actual_delivery_date, ship_date) IS NULL, 'not yet shipped',
             if(actual_delivery_date IS NULL, 'shipped, awaiting invoice',
                'delivered, awaiting invoice'))) AS invoice_match_status
FROM orders_with_shipments
LEFT JOIN invoices_per_shipment USING (shipment_ref_standardized)
