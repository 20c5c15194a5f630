"""Report tables for the executive, sales, logistics and customer dashboards."""
