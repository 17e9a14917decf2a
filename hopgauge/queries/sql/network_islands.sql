SELECT * FROM islands
