"""Second layer: entity resolution of bookings and reports into owners, boats and vendors."""
