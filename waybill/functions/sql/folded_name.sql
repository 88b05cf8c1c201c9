translate($value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ' || chr(12288), 'abcdefghijklmnopqrstuvwxyz')
