SELECT id, id_machine, count(*) OVER () AS fleet_size FROM register
