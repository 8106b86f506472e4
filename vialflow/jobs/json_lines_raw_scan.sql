-- Reference result of json_lines_raw_scan: lines of complete .json registry files.
SELECT doc FROM registry_records WHERE ends_with(landed_file, '.json')
