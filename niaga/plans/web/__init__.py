"""Jobs over stored web pages: records per block and links per chosen tag."""
