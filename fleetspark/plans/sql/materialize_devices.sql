FROM valid_devices
