FROM export_differences
