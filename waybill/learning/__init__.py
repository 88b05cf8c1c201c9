"""Statistical models fitted to historical orders, shipments and invoices."""
