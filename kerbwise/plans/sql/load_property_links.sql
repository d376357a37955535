SELECT * FROM property_links
