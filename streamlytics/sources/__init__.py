"""Reading tables; parsing landed lines and topic records; text file sinks and scans."""
